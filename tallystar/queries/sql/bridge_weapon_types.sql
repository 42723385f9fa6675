-- The weapon slots that the dashboard counts.
-- uses: weapon_slots
SELECT city_id, weap_type_id, weap_subtype_id, weap_detail
FROM weapon_slots
WHERE slot = 1 OR (attack_type2_id IS NOT NULL AND attack_type2_id IS DISTINCT FROM attack_type_id)
