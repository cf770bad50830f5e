-- Per region: active registered markets, markets that quoted, products quoted.
WITH q AS (SELECT m.region_id, d.market_id, d.product_id
           FROM price_detail d JOIN market_dim m ON m.market_id = d.market_id)
SELECT r.region_id, r.region_name,
       (SELECT count(*) FROM market_dim m WHERE m.region_id = r.region_id AND m.is_active = 1) AS active_markets,
       (SELECT count(DISTINCT market_id) FROM q WHERE q.region_id = r.region_id) AS quoting_markets,
       (SELECT count(DISTINCT product_id) FROM q WHERE q.region_id = r.region_id) AS products
FROM region_dim r
