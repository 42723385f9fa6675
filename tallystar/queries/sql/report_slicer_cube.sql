-- Totals for every subset of the four main slicers.
-- uses: calendar_incidents
SELECT grouping(calendar_year, region_id, attack_type_id, target_type_id)::INT AS totalled_over,
    calendar_year AS year, region_id, attack_type_id, target_type_id,
    count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths,
    count(DISTINCT country_id) AS n_countries
FROM calendar_incidents
GROUP BY CUBE (calendar_year, region_id, attack_type_id, target_type_id) HAVING count(*) > 0
