-- The size of each star table, and whether its key is sound.
-- uses: check_primary_keys, dim_dates, bridge_attack_types, bridge_weapon_types
-- uses: fact_deadliest_by_country, fact_deadliest_by_group
SELECT replace(table_name, 'clean_incidents', 'fact_incidents') AS table_name, n_rows, ok AS key_ok
FROM check_primary_keys
UNION ALL SELECT 'dim_dates', count(*), NULL FROM dim_dates
UNION ALL SELECT 'bridge_attack_types', count(*), NULL FROM bridge_attack_types
UNION ALL SELECT 'bridge_weapon_types', count(*), NULL FROM bridge_weapon_types
UNION ALL SELECT 'fact_deadliest_by_country', count(*), NULL FROM fact_deadliest_by_country
UNION ALL SELECT 'fact_deadliest_by_group', count(*), NULL FROM fact_deadliest_by_group
