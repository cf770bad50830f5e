-- Series with at least 30 stored rows.
SELECT product_id, region_id, count(*) AS row_count, max(trade_date) AS last_date
FROM price_detail GROUP BY ALL HAVING count(*) >= 30
