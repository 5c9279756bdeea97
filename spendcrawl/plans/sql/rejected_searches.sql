-- Rejected searches with the failing fields in field order.
SELECT search_id, errors FROM (
    SELECT search_id, list_filter([
               CASE WHEN title IS NULL OR length(title) < 1 THEN 'title' END,
               CASE WHEN location IS NULL OR length(location) < 1 THEN 'location' END,
               CASE WHEN coalesce(distance, 10) NOT BETWEEN 0 AND 100 THEN 'distance' END,
               CASE WHEN coalesce(time_posted, 'ALL') NOT IN ('ALL', 'DAY', 'WEEK', 'MONTH') THEN 'time_posted' END,
               CASE WHEN coalesce(remote_mode, 'ALL') NOT IN ('ALL', 'ONSITE', 'HYBRID', 'REMOTE') THEN 'remote_mode' END
           ], lambda x: x IS NOT NULL) AS errors FROM search_specs
) WHERE len(errors) > 0
