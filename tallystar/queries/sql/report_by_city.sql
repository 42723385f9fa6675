-- Totals per city, within each country and worldwide.
-- uses: clean_incidents
SELECT 'country' AS scope, country_id, city,
    count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths
FROM clean_incidents GROUP BY country_id, city
UNION ALL
SELECT 'world', NULL, city, count(*), sum(n_kills)::BIGINT FROM clean_incidents GROUP BY city
