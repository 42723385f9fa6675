-- Place names that occur in several countries.
-- uses: clean_incidents
SELECT level, name, country_id, count(*) AS n_incidents,
    count(*) OVER (PARTITION BY level, name) AS n_countries,
    row_number() OVER (PARTITION BY level, name ORDER BY count(*) DESC, country_id) = 1 AS is_main
FROM (
    SELECT 'state' AS level, state AS name, country_id FROM clean_incidents
    UNION ALL SELECT 'city', city, country_id FROM clean_incidents
)
WHERE name IS NOT NULL
GROUP BY level, name, country_id
QUALIFY n_countries > 1
