-- The main fact table.
-- uses: clean_incidents, dim_states, dim_cities
SELECT
    incident_id, date, country_id, region_id, state_id, city_id, latitude, longitude,
    location_description, summary, success, suicide, attack_type_id, attack_type2_id,
    attack_type3_id, target_type_id, target_subtype_id, group_name, motive,
    guncertain1 AS guncertain, individual, n_perps, n_perps_captured, weap_type1_id,
    weap_subtype1_id, weap_type2_id, weap_subtype2_id, weap_detail, n_kills, n_wounded,
    prop_dam, prop_dam_extent_id, prop_value, prop_dam_desc, hostkid_outcome_id
FROM clean_incidents LEFT JOIN dim_states USING (state) LEFT JOIN dim_cities USING (city)
