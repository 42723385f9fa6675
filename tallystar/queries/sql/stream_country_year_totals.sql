-- Totals per country and calendar year.
-- uses: calendar_incidents
SELECT country_id, calendar_year AS year, count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths
FROM calendar_incidents GROUP BY country_id, calendar_year
