-- Newest successful fetch of each page URL.
SELECT page_id, url, fetch_time, http_status, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetch_time DESC, page_id DESC) AS k
  FROM price_pages WHERE http_status = 200 AND html IS NOT NULL)
WHERE k = 1
