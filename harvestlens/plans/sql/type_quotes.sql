-- Scraped quote strings typed: stripped text, strict decimals, zero-default volumes and coordinates.
SELECT coalesce(regexp_replace(product_id, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS product_id,
       coalesce(regexp_replace(product_name, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS product_name,
       coalesce(regexp_replace(category, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS category,
       coalesce(regexp_replace(spec, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS spec,
       coalesce(regexp_replace(unit, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS unit,
       CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(regexp_replace(wholesale_price, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '￥', ''), '¥', ''), '元', ''), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(TRY_CAST(regexp_replace(replace(replace(replace(regexp_replace(wholesale_price, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '￥', ''), '¥', ''), '元', ''), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS DOUBLE) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) END AS wholesale_price,
       CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(regexp_replace(retail_price, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '￥', ''), '¥', ''), '元', ''), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(TRY_CAST(regexp_replace(replace(replace(replace(regexp_replace(retail_price, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '￥', ''), '¥', ''), '元', ''), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS DOUBLE) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) END AS retail_price,
       CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(regexp_replace(highest_price, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '￥', ''), '¥', ''), '元', ''), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(TRY_CAST(regexp_replace(replace(replace(replace(regexp_replace(highest_price, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '￥', ''), '¥', ''), '元', ''), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS DOUBLE) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) END AS highest_price,
       CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(regexp_replace(lowest_price, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '￥', ''), '¥', ''), '元', ''), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(TRY_CAST(regexp_replace(replace(replace(replace(regexp_replace(lowest_price, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '￥', ''), '¥', ''), '元', ''), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS DOUBLE) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) END AS lowest_price,
       CASE WHEN regexp_full_match(regexp_replace(replace(replace(replace(regexp_replace(avg_price, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '￥', ''), '¥', ''), '元', ''), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(TRY_CAST(regexp_replace(replace(replace(replace(regexp_replace(avg_price, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '￥', ''), '¥', ''), '元', ''), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS DOUBLE) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) END AS avg_price,
       coalesce(regexp_replace(market_id, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS market_id,
       coalesce(regexp_replace(market_name, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS market_name,
       coalesce(regexp_replace(market_type, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS market_type,
       coalesce(regexp_replace(region, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS region,
       coalesce(regexp_replace(address, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS address,
       coalesce(CASE WHEN regexp_full_match(regexp_replace(latitude, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(TRY_CAST(regexp_replace(latitude, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS DOUBLE) AS DECIMAL(38,10)), 6)::DECIMAL(10,6) END, 0::DECIMAL(10,6)) AS latitude,
       coalesce(CASE WHEN regexp_full_match(regexp_replace(longitude, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(TRY_CAST(regexp_replace(longitude, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS DOUBLE) AS DECIMAL(38,10)), 6)::DECIMAL(10,6) END, 0::DECIMAL(10,6)) AS longitude,
       coalesce(CASE WHEN regexp_full_match(regexp_replace(trade_volume, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(TRY_CAST(regexp_replace(trade_volume, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS DOUBLE) AS DECIMAL(38,10)), 2)::DECIMAL(15,2) END, 0::DECIMAL(15,2)) AS trade_volume,
       coalesce(regexp_replace(trade_date, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS trade_date,
       try_strptime(regexp_replace(crawl_time, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '%Y-%m-%d %H:%M:%S') AS crawl_time,
       coalesce(regexp_replace(source, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS source,
       coalesce(regexp_replace(source_url, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS source_url
FROM quote_items
