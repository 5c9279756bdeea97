-- Distinct search URLs with the number of searches sharing each.
WITH v AS (
    SELECT search_id,
           regexp_replace(title, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
           regexp_replace(location, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS location,
           CAST(coalesce(distance, 10) AS INTEGER) AS distance,
           coalesce(time_posted, 'ALL') AS time_posted,
           coalesce(remote_mode, 'ALL') AS remote_mode,
           submitted_at
    FROM search_specs
    WHERE title IS NOT NULL AND length(title) >= 1
      AND location IS NOT NULL AND length(location) >= 1
      AND coalesce(distance, 10) BETWEEN 0 AND 100
      AND coalesce(time_posted, 'ALL') IN ('ALL', 'DAY', 'WEEK', 'MONTH')
      AND coalesce(remote_mode, 'ALL') IN ('ALL', 'ONSITE', 'HYBRID', 'REMOTE')
), u AS (SELECT search_id, submitted_at, 'https://jobboard.example/jobs/search?keywords=' || replace(url_encode(title), '%20', '+')
           || '&location=' || replace(url_encode(location), '%20', '+')
           || '&distance=' || CAST(distance AS VARCHAR)
           || CASE time_posted WHEN 'DAY' THEN '&f_TPR=r86400' WHEN 'WEEK' THEN '&f_TPR=r604800'
                               WHEN 'MONTH' THEN '&f_TPR=r2592000' ELSE '' END
           || CASE remote_mode WHEN 'ONSITE' THEN '&f_WT=1' WHEN 'HYBRID' THEN '&f_WT=2'
                               WHEN 'REMOTE' THEN '&f_WT=3' ELSE '' END AS url FROM v)
SELECT url, CAST(count(DISTINCT search_id) AS BIGINT) AS searches, min(submitted_at) AS first_submitted_at
FROM u GROUP BY url
