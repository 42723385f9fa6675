-- Selected incidents with a hostage outcome per 100 of their rows in the attack bridge.
-- uses: selected_incidents, bridge_attack_types
SELECT selection_id, n_with_outcome, n_bridge_rows,
    100::DOUBLE * n_with_outcome / n_bridge_rows AS kidnapping_pct
FROM slicer_selections
LEFT JOIN (
    SELECT selection_id, nullif(count(hostkid_outcome_id), 0) AS n_with_outcome
    FROM selected_incidents JOIN clean_incidents USING (incident_id) GROUP BY selection_id
) USING (selection_id)
LEFT JOIN (
    SELECT selection_id, count(*) AS n_bridge_rows
    FROM selected_incidents JOIN bridge_attack_types USING (incident_id) GROUP BY selection_id
) USING (selection_id)
