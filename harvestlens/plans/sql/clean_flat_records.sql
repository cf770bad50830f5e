-- Dump records cleaned into flat quotes; unusable records dropped.
WITH r AS (
  SELECT regexp_replace(regexp_extract(dump_file, '[^/]*$'), '_data\.json$', '') AS source,
         CASE WHEN json_type(payload, '$.product_name') IS NULL THEN '' ELSE regexp_replace(json_extract_string(payload, '$.product_name'), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') END AS product_name,
         CASE WHEN json_type(payload, '$.price') IS NULL THEN 0::DECIMAL(10,2) WHEN json_type(payload, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN round(CAST(CAST(json_extract_string(payload, '$.price') AS DOUBLE) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) WHEN json_type(payload, '$.price') = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(json_extract_string(payload, '$.price'), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(TRY_CAST(regexp_replace(json_extract_string(payload, '$.price'), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') AS DOUBLE) AS DECIMAL(38,10)), 2)::DECIMAL(10,2) END END AS price,
         CASE WHEN json_type(payload, '$.unit') IS NULL THEN 'kg' ELSE regexp_replace(json_extract_string(payload, '$.unit'), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') END AS unit,
         CASE WHEN json_type(payload, '$.location') IS NULL THEN '贵州' ELSE regexp_replace(json_extract_string(payload, '$.location'), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') END AS location,
         left(regexp_replace(json_extract_string(payload, '$.date'), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g'), 19) AS h,
         CASE WHEN json_type(payload, '$.category') IS NULL THEN '' ELSE regexp_replace(json_extract_string(payload, '$.category'), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') END AS category,
         CASE WHEN json_type(payload, '$.url') IS NULL THEN '' ELSE regexp_replace(json_extract_string(payload, '$.url'), '^[\s\x{0B}\pZ\x{85}]+|[\s\x{0B}\pZ\x{85}]+$', '', 'g') END AS url,
         payload AS raw_data,
         (coalesce(json_type(payload, '$.product_name') = 'NULL', false) OR coalesce(json_type(payload, '$.price') = 'NULL', false) OR coalesce(json_type(payload, '$.unit') = 'NULL', false) OR coalesce(json_type(payload, '$.location') = 'NULL', false) OR coalesce(json_type(payload, '$.category') = 'NULL', false)) AS unusable
  FROM dump_records),
p AS (SELECT *, coalesce(CASE WHEN regexp_full_match(h, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(h, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(h, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(h, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) END, CASE WHEN regexp_full_match(h, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$') THEN try_cast(regexp_extract(h, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(h, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(h, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$', 3), 2, '0') AS DATE) END, CASE WHEN regexp_full_match(h, '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日$') THEN try_cast(regexp_extract(h, '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日$', 1) || '-' || lpad(regexp_extract(h, '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日$', 2), 2, '0') || '-' || lpad(regexp_extract(h, '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日$', 3), 2, '0') AS DATE) END, CASE WHEN regexp_full_match(h, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$') AND CAST(regexp_extract(h, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 4) AS INTEGER) < 24 AND CAST(regexp_extract(h, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 5) AS INTEGER) < 60 AND CAST(regexp_extract(h, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 6) AS INTEGER) < 60 THEN try_cast(regexp_extract(h, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(h, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(h, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 3), 2, '0') AS DATE) END) AS parsed FROM r)
SELECT source, product_name, price, unit, location,
       coalesce(parsed, CAST(TIMESTAMP '{now}' AS DATE)) AS date, category, url, raw_data,
       parsed IS NULL AS date_defaulted
FROM p WHERE NOT unusable AND price > 0 AND product_name <> ''
