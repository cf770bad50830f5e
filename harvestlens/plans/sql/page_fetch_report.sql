-- Crawl health per host and HTTP status.
SELECT lower(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([^/?#:]*)', 2), '')) AS host,
       http_status, count(*) AS pages, count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE html IS NULL OR NOT regexp_matches(html, '[^\s\x{0B}\pZ\x{85}]')) AS empty_bodies,
       max(fetch_time) AS last_fetch
FROM price_pages GROUP BY ALL
