-- Daily attempts by outcome over the distinct captures.
WITH c AS (SELECT DISTINCT capture_id, fetched_at, status FROM page_captures)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 429) AS BIGINT) AS throttled,
       CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS server_errors,
       CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 499 AND status <> 429) AS BIGINT) AS client_errors,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS network_errors,
       CAST(count(*) FILTER (WHERE status IS NOT NULL AND status <> 200 AND status NOT BETWEEN 400 AND 599) AS BIGINT) AS other
FROM c GROUP BY 1
