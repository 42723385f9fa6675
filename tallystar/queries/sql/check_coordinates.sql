-- Incidents with unusable coordinates, or over 100 km from their town's commonest position.
-- uses: clean_incidents
WITH judged AS (
    SELECT *,
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
             WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
             WHEN latitude = 0 AND longitude = 0 THEN 'zero' END AS flaw
    FROM clean_incidents
),
towns AS (
    SELECT DISTINCT ON (country_id, state, city) country_id, state, city,
        latitude AS town_latitude, longitude AS town_longitude
    FROM judged WHERE flaw IS NULL
    GROUP BY country_id, state, city, latitude, longitude
    ORDER BY count(*) DESC, latitude, longitude
)
SELECT src_row_id, coalesce(flaw, 'far_from_town') AS problem, latitude, longitude, town_latitude,
    town_longitude
FROM judged LEFT JOIN towns USING (country_id, state, city)
WHERE CASE WHEN flaw IS NOT NULL THEN true ELSE
    sin(radians(latitude)) * sin(radians(town_latitude))
        + cos(radians(latitude)) * cos(radians(town_latitude))
            * cos(radians(longitude - town_longitude))
        < cos(100 / 6371) END
