-- Accepted searches, defaults filled, title and location stripped of white space.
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
)
SELECT search_id, title, location, distance, time_posted, remote_mode FROM v
