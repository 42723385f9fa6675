-- The dimensions that come from one code column each.
-- uses: clean_incidents
WITH pairs(dimension, id, label) AS (
    SELECT 'dim_regions', region_id, region FROM clean_incidents
    UNION
    SELECT 'dim_target_types', target_type_id, target_type FROM clean_incidents
    UNION
    SELECT 'dim_target_subtypes', target_subtype_id, target_subtype FROM clean_incidents
    UNION
    SELECT 'dim_damage_extents', prop_dam_extent_id, prop_dam_extent FROM clean_incidents
    UNION
    SELECT 'dim_hostage_outcomes', hostkid_outcome_id, hostkid_outcome FROM clean_incidents
)
SELECT * FROM pairs WHERE id IS NOT NULL OR dimension = 'dim_target_types'
