-- The six data tests as one report.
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
),
mart AS (SELECT city, sum(total_spend) AS sum FROM stg GROUP BY city, total_spend),
r AS (
    SELECT 'stg__addresses' AS model, 'company_id' AS field, 'unique' AS test,
           (SELECT count(*) FROM (SELECT company_id FROM stg WHERE company_id IS NOT NULL
                                  GROUP BY company_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'stg__addresses', 'company_id', 'not_null', (SELECT count(*) FROM stg WHERE company_id IS NULL)
    UNION ALL SELECT 'stg__addresses', 'address', 'not_null', (SELECT count(*) FROM stg WHERE address IS NULL)
    UNION ALL SELECT 'stg__addresses', 'total_spend', 'not_null', (SELECT count(*) FROM stg WHERE total_spend IS NULL)
    UNION ALL SELECT 'fct_spend_by_city', 'city', 'not_null', (SELECT count(*) FROM mart WHERE city IS NULL)
    UNION ALL SELECT 'fct_spend_by_city', 'sum', 'not_null', (SELECT count(*) FROM mart WHERE sum IS NULL)
)
SELECT model, field, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
