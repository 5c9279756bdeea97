-- Staged rows per city label.
WITH stg_cities AS (
    SELECT trim(upper(replace(replace(city, '*', ''), 'ß', 'SS')), ' ') AS city
    FROM raw_cities
    WHERE city IS NOT NULL AND city NOT IN ('England', 'Scotland', 'Wales', 'Northern Ireland')
), stg AS (
    SELECT a.company_id,
           upper(replace(a.address, 'ß', 'SS')) AS address,
           CAST(trim(a.total_spend, ' ' || chr(9)) AS DECIMAL(38, 9)) AS total_spend,
           coalesce((SELECT max(c.city) FROM stg_cities c
                     WHERE strpos(a.address, chr(10) || c.city || ',') > 0), 'OTHER') AS city
    FROM raw_addresses a
    WHERE a.address IS NOT NULL
)
SELECT city, CAST(count(*) AS BIGINT) AS addresses FROM stg GROUP BY city
