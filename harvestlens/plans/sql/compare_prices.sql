-- P_C01_001 across all registered regions on 2025-06-30, cheapest first.
WITH d AS (SELECT * FROM ({daily_summary})
           WHERE product_id = 'P_C01_001' AND summary_date = DATE '2025-06-30'
             AND region_id IN (SELECT region_id FROM region_dim) AND avg_price IS NOT NULL)
SELECT d.region_id, r.region_name, d.avg_price, d.min_price, d.max_price,
       (rank() OVER (ORDER BY d.avg_price))::INTEGER AS price_rank
FROM d LEFT JOIN region_dim r USING (region_id)
