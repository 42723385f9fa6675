-- Every first weapon slot, and every second one that names a type.
-- uses: weapon_slots
SELECT incident_id, slot, country_id, weap_type_id, weap_subtype_id, weap_detail
FROM weapon_slots WHERE slot = 1 OR weap_type_id IS NOT NULL
