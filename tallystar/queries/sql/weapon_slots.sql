-- Both weapon slots of every incident, filled or not.
-- uses: fact_incidents
SELECT *, unnest([1, 2]) AS slot, unnest([weap_type1_id, weap_type2_id]) AS weap_type_id,
    unnest([weap_subtype1_id, weap_subtype2_id]) AS weap_subtype_id
FROM fact_incidents
