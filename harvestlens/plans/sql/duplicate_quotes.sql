-- Price ids stored more than once, with copies, distinct versions and crawl span.
WITH v AS (SELECT *, count(*) OVER (PARTITION BY price_id) AS copies FROM price_detail),
dv AS (SELECT DISTINCT * FROM price_detail)
SELECT price_id, any_value(c.copies) AS copies, count(*) AS versions,
       min(crawl_time) AS first_crawl, max(crawl_time) AS last_crawl
FROM dv JOIN (SELECT DISTINCT price_id, copies FROM v WHERE copies > 1) c USING (price_id)
GROUP BY price_id
