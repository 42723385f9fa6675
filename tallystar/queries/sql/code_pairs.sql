-- The (id, label) pairs of all code lists.
-- uses: dim_countries, code_dimensions, slot_dimensions
SELECT * FROM code_dimensions
UNION ALL SELECT * FROM slot_dimensions
UNION ALL SELECT 'dim_countries', country_id, country FROM dim_countries
