-- Totals by calendar year beside totals by reported year.
-- uses: calendar_incidents
SELECT country_id, year,
    count(*) FILTER (shown) AS dashboard_incidents,
    count(*) FILTER (NOT shown) AS source_incidents,
    (sum(n_kills) FILTER (shown))::BIGINT AS dashboard_deaths,
    (sum(n_kills) FILTER (NOT shown))::BIGINT AS source_deaths,
    dashboard_incidents = source_incidents
        AND dashboard_deaths IS NOT DISTINCT FROM source_deaths AS matches
FROM (
    SELECT true AS shown, country_id, calendar_year AS year, n_kills FROM calendar_incidents
    UNION ALL SELECT false, country_id, year, n_kills FROM calendar_incidents
)
GROUP BY country_id, year
