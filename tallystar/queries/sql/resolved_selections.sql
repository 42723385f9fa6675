-- The selections, with the ids that each list of labels stands for.
-- uses: code_pairs
SELECT *,
    (SELECT list(id) FROM code_pairs WHERE dimension = 'dim_regions'
        AND list_contains(regions, label)) AS region_ids,
    (SELECT list(id) FROM code_pairs WHERE dimension = 'dim_countries'
        AND list_contains(countries, label)) AS country_ids,
    (SELECT list(id) FROM code_pairs WHERE dimension = 'dim_attack_types'
        AND list_contains(attack_types, label)) AS attack_type_ids,
    (SELECT list(id) FROM code_pairs WHERE dimension = 'dim_target_types'
        AND list_contains(target_types, label)) AS target_type_ids,
    (SELECT list(id) FROM code_pairs WHERE dimension = 'dim_weapon_types'
        AND list_contains(weapon_types, label)) AS weap_type_ids
FROM slicer_selections
