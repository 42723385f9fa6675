-- How many dimension rows each fact row finds, per relationship.
-- uses: fact_incidents, code_pairs, dim_dates, dim_states, dim_cities, dim_groups
WITH offered(column_name, id) AS (
    SELECT 'date', date::VARCHAR FROM dim_dates
    UNION ALL SELECT 'state_id', state_id FROM dim_states
    UNION ALL SELECT 'city_id', city_id FROM dim_cities
    UNION ALL SELECT 'group_name', group_name FROM dim_groups
    UNION ALL SELECT 'country_id', id FROM code_pairs
        WHERE dimension = 'dim_countries'
    UNION ALL SELECT 'region_id', id FROM code_pairs
        WHERE dimension = 'dim_regions'
    UNION ALL SELECT 'attack_type_id', id FROM code_pairs
        WHERE dimension = 'dim_attack_types'
    UNION ALL SELECT 'target_type_id', id FROM code_pairs
        WHERE dimension = 'dim_target_types'
    UNION ALL SELECT 'target_subtype_id', id FROM code_pairs
        WHERE dimension = 'dim_target_subtypes'
    UNION ALL SELECT 'weap_type1_id', id FROM code_pairs
        WHERE dimension = 'dim_weapon_types'
    UNION ALL SELECT 'weap_subtype1_id', id FROM code_pairs
        WHERE dimension = 'dim_weapon_subtypes'
    UNION ALL SELECT 'prop_dam_extent_id', id FROM code_pairs
        WHERE dimension = 'dim_damage_extents'
    UNION ALL SELECT 'hostkid_outcome_id', id FROM code_pairs
        WHERE dimension = 'dim_hostage_outcomes'
),
checked AS (
    SELECT unnest([
        'date', 'state_id', 'city_id', 'group_name', 'country_id', 'region_id',
        'attack_type_id', 'target_type_id', 'target_subtype_id', 'weap_type1_id',
        'weap_subtype1_id', 'prop_dam_extent_id', 'hostkid_outcome_id'
    ]) AS column_name
),
used AS (
    SELECT column_name, id
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_incidents)
    UNPIVOT INCLUDE NULLS (id FOR column_name IN (COLUMNS(*)))
),
found AS (
    SELECT *, (
        SELECT count(*) FROM offered o WHERE o.column_name = used.column_name AND o.id = used.id
    ) AS n
    FROM used
)
SELECT column_name, count(n) FILTER (id IS NULL) AS n_null, count(id) FILTER (n = 0) AS n_orphans,
    count(id) FILTER (n = 1) AS n_single, count(id) FILTER (n > 1) AS n_ambiguous
FROM checked LEFT JOIN found USING (column_name)
GROUP BY column_name
