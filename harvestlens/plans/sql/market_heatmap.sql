-- Mean price, volume and quotes per market with usable coordinates.
WITH q AS (SELECT market_id, avg(avg_price) AS m, sum(trade_volume) AS v, count(*) AS quotes
           FROM price_detail GROUP BY market_id)
SELECT q.market_id, md.market_name, md.latitude, md.longitude,
       round(CAST(q.m AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS avg_price,
       q.v::DECIMAL(15,2) AS total_volume, q.quotes
FROM q JOIN market_dim md USING (market_id)
WHERE md.latitude IS NOT NULL AND md.longitude IS NOT NULL
  AND NOT (md.latitude = 0 AND md.longitude = 0)
