-- The distinct duplicate keys.
-- uses: grouped_reports
SELECT DISTINCT
    date, country_id, region_id, state, city, latitude, longitude, summary, attack_type_id,
    attack_type2_id, attack_type3_id, target_type_id, target_subtype_id, group_name,
    weap_type1_id, weap_subtype1_id, weap_type2_id, weap_subtype2_id, weap_detail, n_kills,
    n_wounded, prop_dam_extent_id, prop_value, hostkid_outcome_id
FROM grouped_reports
