-- Daily summary of the series P_C01_001 in R00101 over the whole table.
SELECT summary_date, avg_price, max_price, min_price, total_volume, market_count, price_trend
FROM ({daily_summary}) WHERE product_id = 'P_C01_001' AND region_id = 'R00101'
