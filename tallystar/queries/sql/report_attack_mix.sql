-- How many selected incidents have each attack type in any slot.
-- uses: selected_incidents, bridge_attack_types, measure_totals
SELECT selection_id, b.attack_type_id, count(*) AS n_incidents,
    count(*) FILTER (b.attack_type_id IS NOT DISTINCT FROM i.attack_type_id) AS n_as_first,
    100::DOUBLE * count(*) / max(t.n_incidents) AS pct_of_incidents
FROM selected_incidents
JOIN bridge_attack_types b USING (incident_id)
JOIN clean_incidents i USING (incident_id)
JOIN measure_totals t USING (selection_id)
GROUP BY selection_id, b.attack_type_id
