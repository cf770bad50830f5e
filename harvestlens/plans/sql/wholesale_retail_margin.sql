-- Per product and month: mean retail-wholesale gap and overall markup rate.
SELECT product_id, year(trade_date)::INTEGER AS year, month(trade_date)::INTEGER AS month, count(*) AS rows,
       round(CAST(avg(retail_price - wholesale_price) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) AS avg_margin,
       round(CAST(sum(retail_price - wholesale_price) * 100.0 / sum(wholesale_price) AS DECIMAL(38,10)), 2)::DECIMAL(15,2) AS margin_rate
FROM price_detail WHERE wholesale_price > 0 AND retail_price > 0
GROUP BY ALL
