-- Latest successful capture of each URL by fetch time, ties by greatest capture id.
SELECT url, capture_id, crawl_id, fetched_at FROM (
    SELECT url, capture_id, crawl_id, fetched_at,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS rn
    FROM page_captures WHERE status = 200
) WHERE rn = 1
