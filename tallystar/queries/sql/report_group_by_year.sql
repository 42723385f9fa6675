-- Totals per group and calendar year.
-- uses: calendar_incidents
SELECT group_name, calendar_year AS year, count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths
FROM calendar_incidents GROUP BY group_name, calendar_year
