-- Each incident's distinct attack types. An empty first slot counts as one.
-- uses: fact_incidents
SELECT DISTINCT country_id, city_id, incident_id, code AS attack_type_id
FROM (
    SELECT country_id, city_id, incident_id, unnest([1, 2, 3]) AS slot,
        unnest([attack_type_id, attack_type2_id, attack_type3_id]) AS code
    FROM fact_incidents
)
WHERE slot = 1 OR code IS NOT NULL
