-- Damage per country and extent.
-- uses: clean_incidents
SELECT country_id, prop_dam_extent_id, count(*) AS n_incidents,
    count(*) FILTER (prop_value > 0) AS n_valued, sum(prop_value)::DECIMAL(28, 2) AS total_value,
    (list(prop_value ORDER BY prop_value) FILTER (prop_value > 0))[(n_valued + 1) // 2]
        AS median_value
FROM clean_incidents GROUP BY country_id, prop_dam_extent_id
