-- Staged city names held by two or more rows.
WITH stg_cities AS (
    SELECT trim(upper(replace(replace(city, '*', ''), 'ß', 'SS')), ' ') AS city
    FROM raw_cities
    WHERE city IS NOT NULL AND city NOT IN ('England', 'Scotland', 'Wales', 'Northern Ireland')
)
SELECT city, CAST(count(*) AS BIGINT) AS n FROM stg_cities GROUP BY city HAVING count(*) > 1
