-- Whole-period summary per product and region, with names.
WITH d AS ({daily_summary}),
g AS (SELECT product_id, region_id, count(*) AS days, avg(avg_price) AS m,
             max(max_price) AS mx, min(min_price) AS mn, sum(total_volume) AS v
      FROM d GROUP BY ALL)
SELECT g.product_id, p.product_name, g.region_id, r.region_name, g.days,
       round(CAST(g.m AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS avg_price,
       g.mx::DECIMAL(10,2) AS max_price, g.mn::DECIMAL(10,2) AS min_price,
       g.v::DECIMAL(15,2) AS total_volume
FROM g LEFT JOIN product_dim p USING (product_id) LEFT JOIN region_dim r USING (region_id)
