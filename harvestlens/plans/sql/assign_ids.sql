-- Filled quotes with empty product and market ids derived from names.
SELECT CASE WHEN product_id = '' THEN replace('P_' || category || '_' || product_name, ' ', '_') ELSE product_id END AS product_id, product_name, category, spec, unit, wholesale_price, retail_price, highest_price, lowest_price, avg_price, CASE WHEN market_id = '' THEN replace('M_' || region || '_' || market_name, ' ', '_') ELSE market_id END AS market_id, market_name, market_type, region, address, latitude, longitude, trade_volume, trade_date, coalesce(crawl_time, TIMESTAMP '{now}') AS crawl_time, source, source_url
FROM (SELECT product_id, product_name, category, spec, unit, wholesale_price, retail_price, CASE WHEN (highest_price IS NOT NULL AND highest_price <> 0) THEN highest_price WHEN (wholesale_price IS NOT NULL AND wholesale_price <> 0) THEN wholesale_price WHEN (retail_price IS NOT NULL AND retail_price <> 0) THEN retail_price ELSE highest_price END::DECIMAL(10,2) AS highest_price, CASE WHEN (lowest_price IS NOT NULL AND lowest_price <> 0) THEN lowest_price WHEN (wholesale_price IS NOT NULL AND wholesale_price <> 0) THEN wholesale_price WHEN (retail_price IS NOT NULL AND retail_price <> 0) THEN retail_price ELSE lowest_price END::DECIMAL(10,2) AS lowest_price, CASE WHEN (avg_price IS NOT NULL AND avg_price <> 0) THEN avg_price WHEN (wholesale_price IS NOT NULL AND wholesale_price <> 0) AND (retail_price IS NOT NULL AND retail_price <> 0) THEN round(CAST((wholesale_price + retail_price) / 2 AS DECIMAL(38,10)), 2) WHEN (wholesale_price IS NOT NULL AND wholesale_price <> 0) THEN wholesale_price WHEN (retail_price IS NOT NULL AND retail_price <> 0) THEN retail_price ELSE avg_price END::DECIMAL(10,2) AS avg_price, market_id, market_name, market_type, region, address, latitude, longitude, trade_volume, trade_date, crawl_time, source, source_url
FROM (SELECT product_id, product_name, category, spec, CASE WHEN contains(unit, '公斤') OR contains(unit, '斤') THEN '千克' ELSE unit END AS unit, CASE WHEN (NOT contains(unit, '公斤') AND contains(unit, '斤')) THEN (wholesale_price * 2)::DECIMAL(10,2) ELSE wholesale_price END AS wholesale_price, CASE WHEN (NOT contains(unit, '公斤') AND contains(unit, '斤')) THEN (retail_price * 2)::DECIMAL(10,2) ELSE retail_price END AS retail_price, CASE WHEN (NOT contains(unit, '公斤') AND contains(unit, '斤')) THEN (highest_price * 2)::DECIMAL(10,2) ELSE highest_price END AS highest_price, CASE WHEN (NOT contains(unit, '公斤') AND contains(unit, '斤')) THEN (lowest_price * 2)::DECIMAL(10,2) ELSE lowest_price END AS lowest_price, CASE WHEN (NOT contains(unit, '公斤') AND contains(unit, '斤')) THEN (avg_price * 2)::DECIMAL(10,2) ELSE avg_price END AS avg_price, market_id, market_name, market_type, region, address, latitude, longitude, trade_volume, trade_date, crawl_time, source, source_url
FROM (SELECT *, CASE WHEN product_name = '' OR market_name = '' OR trade_date = '' THEN 'missing_field'
            WHEN coalesce(wholesale_price < 0, false) OR coalesce(retail_price < 0, false)
              OR coalesce(highest_price < 0, false) OR coalesce(lowest_price < 0, false) THEN 'bad_price'
            WHEN (CASE WHEN regexp_full_match(trade_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(trade_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(trade_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(trade_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END) IS NULL THEN 'bad_date' END AS reject_reason
FROM (SELECT coalesce(regexp_replace(product_id, '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '') AS product_id,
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
FROM quote_items)) WHERE reject_reason IS NULL))
