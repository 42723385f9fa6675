-- Incidents that equal an earlier one after cleaning.
-- uses: clean_incidents
SELECT src_row_id, min(src_row_id) OVER same AS same_as, date, country_id, n_kills
FROM clean_incidents
WINDOW same AS (
    PARTITION BY
        date, country_id, region_id, state, city, latitude, longitude, summary, attack_type_id,
        attack_type2_id, attack_type3_id, target_type_id, target_subtype_id, group_name,
        weap_type1_id, weap_subtype1_id, weap_type2_id, weap_subtype2_id, weap_detail, n_kills,
        n_wounded, prop_dam_extent_id, prop_value, hostkid_outcome_id
)
QUALIFY src_row_id > same_as
