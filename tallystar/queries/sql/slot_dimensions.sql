-- The dimensions that come from several slots.
-- uses: clean_incidents
WITH pairs(dimension, id, label) AS (
    SELECT 'dim_attack_types', attack_type_id, attack_type FROM clean_incidents
    UNION
    SELECT 'dim_attack_types', attack_type2_id, attack_type2 FROM clean_incidents
    UNION
    SELECT 'dim_attack_types', attack_type3_id, attack_type3 FROM clean_incidents
    UNION
    SELECT 'dim_weapon_types', weap_type1_id, weap_type1 FROM clean_incidents
    UNION
    SELECT 'dim_weapon_types', weap_type2_id, weap_type2 FROM clean_incidents
    UNION
    SELECT 'dim_weapon_subtypes', weap_subtype1_id, weap_subtype1 FROM clean_incidents
    UNION
    SELECT 'dim_weapon_subtypes', weap_subtype2_id, weap_subtype2 FROM clean_incidents
)
SELECT * FROM pairs WHERE id IS NOT NULL
