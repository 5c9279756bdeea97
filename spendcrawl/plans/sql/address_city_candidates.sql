-- Every (raw address, staged city) pair where the address names the city.
WITH stg_cities AS (
    SELECT trim(upper(replace(replace(city, '*', ''), 'ß', 'SS')), ' ') AS city
    FROM raw_cities
    WHERE city IS NOT NULL AND city NOT IN ('England', 'Scotland', 'Wales', 'Northern Ireland')
)
SELECT DISTINCT a.address, c.city
FROM (SELECT DISTINCT address FROM raw_addresses WHERE address IS NOT NULL) a
JOIN (SELECT DISTINCT city FROM stg_cities) c ON strpos(a.address, chr(10) || c.city || ',') > 0
