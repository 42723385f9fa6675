-- The located reports without placeholders for places and without the side columns.
SELECT * EXCLUDE (country2_id, country2, hostkid, alternative_id, alternative)
    REPLACE (nullif(state, 'Unknown') AS state, nullif(city, 'Unknown') AS city)
FROM incident_reports WHERE country_id IS NOT NULL AND region_id IS NOT NULL
