-- Each country label's deadliest incident, with the dashboard's placeholders.
-- uses: clean_incidents, dim_countries, code_labels
SELECT DISTINCT ON (c.country) country_id, c.country,
    if(i.n_kills = 0, NULL, date) AS date,
    if(i.n_kills = 0, 'N/A', city) AS city,
    if(i.n_kills = 0, 'N/A', coalesce(summary, 'No Summary Available')) AS summary,
    if(i.n_kills = 0, 'N/A', a.label) AS attack_type,
    if(i.n_kills = 0, 'N/A', group_name) AS group_name,
    coalesce(i.n_kills, 0) AS n_kills
FROM clean_incidents i
JOIN dim_countries c USING (country_id)
JOIN code_labels a ON a.dimension = 'dim_attack_types' AND a.id = attack_type_id
WHERE i.city IS NOT NULL AND weap_type1_id IS NOT NULL
ORDER BY i.n_kills DESC NULLS LAST, incident_id
