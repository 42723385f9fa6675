-- The working table.
-- uses: grouped_reports
SELECT row_number() OVER (ORDER BY date NULLS FIRST, src_row_id) AS incident_id, date,
    * EXCLUDE (
        date, status, first_id, n_same_key, country2_id, country2, hostkid, alternative_id,
        alternative
    ) REPLACE (
        nullif(state, 'Unknown') AS state,
        nullif(city, 'Unknown') AS city,
        if(prop_value < 0, 0, prop_value)::DECIMAL(18, 2) AS prop_value,
        if(prop_dam_extent = 'Minor (likely < $1 million)', 3, prop_dam_extent_id)
            AS prop_dam_extent_id
    )
FROM grouped_reports
WHERE src_row_id = first_id AND country_id IS NOT NULL AND region_id IS NOT NULL
