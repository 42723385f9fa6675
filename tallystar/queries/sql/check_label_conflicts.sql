-- Codes with several labels and labels with several codes.
WITH uses(code_list, id, label) AS (
    SELECT 'country', country_id, country FROM incident_reports
    UNION ALL
    SELECT 'region', region_id, region FROM incident_reports
    UNION ALL
    SELECT 'attack_type', attack_type_id, attack_type FROM incident_reports
    UNION ALL
    SELECT 'attack_type', attack_type2_id, attack_type2 FROM incident_reports
    UNION ALL
    SELECT 'attack_type', attack_type3_id, attack_type3 FROM incident_reports
    UNION ALL
    SELECT 'target_type', target_type_id, target_type FROM incident_reports
    UNION ALL
    SELECT 'target_subtype', target_subtype_id, target_subtype FROM incident_reports
    UNION ALL
    SELECT 'weap_type', weap_type1_id, weap_type1 FROM incident_reports
    UNION ALL
    SELECT 'weap_type', weap_type2_id, weap_type2 FROM incident_reports
    UNION ALL
    SELECT 'weap_subtype', weap_subtype1_id, weap_subtype1 FROM incident_reports
    UNION ALL
    SELECT 'weap_subtype', weap_subtype2_id, weap_subtype2 FROM incident_reports
    UNION ALL
    SELECT 'prop_dam_extent', prop_dam_extent_id, prop_dam_extent FROM incident_reports
    UNION ALL
    SELECT 'hostkid_outcome', hostkid_outcome_id, hostkid_outcome FROM incident_reports
),
pairs AS (SELECT *, count(*) AS n_uses FROM uses WHERE id IS NOT NULL GROUP BY ALL)
SELECT * FROM (
    SELECT *,
        (SELECT count(*) FROM pairs WHERE code_list = p.code_list AND id = p.id) AS n_labels,
        (SELECT sum(1)::BIGINT FROM pairs WHERE code_list = p.code_list AND label = p.label)
            AS n_ids
    FROM pairs p
)
WHERE n_labels > 1 OR n_ids > 1
