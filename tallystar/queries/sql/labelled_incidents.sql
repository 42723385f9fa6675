-- The fact with every key resolved to its label.
-- uses: fact_incidents, code_labels, dim_dates, dim_states, dim_cities, dim_groups
SELECT incident_id, date, weekday_name,
    (SELECT label FROM code_labels WHERE dimension = 'dim_regions'
        AND id = f.region_id) AS region,
    (SELECT label FROM code_labels WHERE dimension = 'dim_countries'
        AND id = f.country_id) AS country,
    state, city,
    (SELECT label FROM code_labels WHERE dimension = 'dim_attack_types'
        AND id = f.attack_type_id) AS attack_type,
    (SELECT label FROM code_labels WHERE dimension = 'dim_target_types'
        AND id = f.target_type_id) AS target_type,
    (SELECT label FROM code_labels WHERE dimension = 'dim_target_subtypes'
        AND id = f.target_subtype_id) AS target_subtype,
    (SELECT label FROM code_labels WHERE dimension = 'dim_weapon_types'
        AND id = f.weap_type1_id) AS weap_type,
    (SELECT label FROM code_labels WHERE dimension = 'dim_weapon_subtypes'
        AND id = f.weap_subtype1_id) AS weap_subtype,
    (SELECT label FROM code_labels WHERE dimension = 'dim_damage_extents'
        AND id = f.prop_dam_extent_id) AS prop_dam_extent,
    (SELECT label FROM code_labels WHERE dimension = 'dim_hostage_outcomes'
        AND id = f.hostkid_outcome_id) AS hostkid_outcome,
    group_name_id, n_kills
FROM fact_incidents f
LEFT JOIN dim_dates USING (date)
LEFT JOIN dim_states USING (state_id)
LEFT JOIN dim_cities USING (city_id)
LEFT JOIN dim_groups USING (group_name)
