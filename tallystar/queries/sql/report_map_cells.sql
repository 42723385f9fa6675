-- Totals per one-degree cell.
-- uses: clean_incidents
SELECT cell_lat, cell_lon, count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths,
    avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude,
    first(country_id ORDER BY of_country DESC, country_id) AS main_country_id
FROM (
    SELECT *, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
        count(*) OVER (PARTITION BY cell_lat, cell_lon, country_id) AS of_country
    FROM clean_incidents WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
GROUP BY cell_lat, cell_lon
