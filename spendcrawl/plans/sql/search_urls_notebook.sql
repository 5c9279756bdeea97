-- Notebook-style search URLs: spaces as %20 only, both filters always present.
SELECT search_id,
       'https://jobboard.example/jobs/search?keywords=' || replace(title, ' ', '%20')
       || '&location=' || replace(location, ' ', '%20')
       || '&distance=' || CAST(coalesce(distance, 10) AS VARCHAR)
       || '&f_TPR=' || CASE coalesce(time_posted, 'ALL') WHEN 'DAY' THEN 'r86400' WHEN 'WEEK' THEN 'r604800'
                                                         WHEN 'MONTH' THEN 'r2592000' ELSE '' END
       || '&f_WT=' || CASE coalesce(remote_mode, 'ALL') WHEN 'ON-SITE' THEN '1' WHEN 'REMOTE' THEN '2'
                                                        WHEN 'HYBRID' THEN '3' ELSE '' END AS url
FROM search_specs
WHERE title IS NOT NULL AND location IS NOT NULL
