-- Daily mean price per product for every region of the tree, over its whole subtree.
WITH RECURSIVE up(region_id, ancestor_id) AS (
  SELECT region_id, region_id FROM region_dim
  UNION
  SELECT u.region_id, t.parent_id FROM up u JOIN region_dim t ON u.ancestor_id = t.region_id
  WHERE t.parent_id IS NOT NULL)
SELECT up.ancestor_id AS region_id, r.level, d.product_id, d.trade_date,
       round(CAST(avg(d.avg_price) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS avg_price,
       count(*) AS row_count
FROM price_detail d JOIN up ON d.region_id = up.region_id
JOIN region_dim r ON r.region_id = up.ancestor_id
GROUP BY up.ancestor_id, r.level, d.product_id, d.trade_date
