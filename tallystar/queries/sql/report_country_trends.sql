-- Every country in every calendar year.
-- uses: calendar_incidents
WITH series AS (
    SELECT g.country_id, g.year::INT AS year, count(incident_id) AS n_incidents
    FROM (SELECT DISTINCT country_id, unnest(range(1970, 2022)) AS year FROM calendar_incidents) g
    LEFT JOIN calendar_incidents i ON i.country_id = g.country_id AND i.calendar_year = g.year
    GROUP BY g.country_id, g.year
)
SELECT *, n_incidents - lag(n_incidents) OVER over_time AS yearly_change,
    (sum(n_incidents) OVER over_time)::BIGINT AS running_total,
    (rank() OVER (PARTITION BY year ORDER BY n_incidents DESC))::INT AS year_rank
FROM series
WINDOW over_time AS (PARTITION BY country_id ORDER BY year)
