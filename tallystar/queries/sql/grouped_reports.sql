-- The reports with a possible date, and the lowest id and the number of their duplicates.
-- uses: dated_reports
SELECT *, min(src_row_id) OVER same AS first_id, count(*) OVER same AS n_same_key
FROM dated_reports
WHERE status <> 'impossible'
WINDOW same AS (
    PARTITION BY
        date, country_id, region_id, state, city, latitude, longitude, summary, attack_type_id,
        attack_type2_id, attack_type3_id, target_type_id, target_subtype_id, group_name,
        weap_type1_id, weap_subtype1_id, weap_type2_id, weap_subtype2_id, weap_detail, n_kills,
        n_wounded, prop_dam_extent_id, prop_value, hostkid_outcome_id
)
