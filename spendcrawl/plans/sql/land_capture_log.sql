-- One row per distinct capture with its UTC fetch day.
SELECT DISTINCT capture_id, crawl_id, url, attempt, fetched_at, status, error, html, user_agent,
       CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day
FROM page_captures
