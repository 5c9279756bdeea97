-- Staged city dictionary: headings and NULL lines dropped, stars removed, upper-cased, spaces trimmed.
SELECT trim(upper(replace(replace(city, '*', ''), 'ß', 'SS')), ' ') AS city
    FROM raw_cities
    WHERE city IS NOT NULL AND city NOT IN ('England', 'Scotland', 'Wales', 'Northern Ireland')
