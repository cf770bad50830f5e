-- Rows crawled up to 2025-11-15 merged with the later batch: latest crawl per price id.
SELECT price_id, product_id, product_name, category_id, market_id, market_name, region_id, region_name,
       avg_price, wholesale_price, retail_price, highest_price, lowest_price, trade_volume, trade_date,
       crawl_time, source, data_quality_score
FROM (SELECT *, row_number() OVER (PARTITION BY price_id ORDER BY crawl_time DESC,
        product_id DESC NULLS LAST, product_name DESC NULLS LAST, category_id DESC NULLS LAST,
        market_id DESC NULLS LAST, market_name DESC NULLS LAST, region_id DESC NULLS LAST,
        region_name DESC NULLS LAST, avg_price DESC NULLS LAST, wholesale_price DESC NULLS LAST,
        retail_price DESC NULLS LAST, highest_price DESC NULLS LAST, lowest_price DESC NULLS LAST,
        trade_volume DESC NULLS LAST, trade_date DESC NULLS LAST, crawl_time DESC NULLS LAST,
        source DESC NULLS LAST, data_quality_score DESC NULLS LAST) AS k
      FROM price_detail)
WHERE k = 1
