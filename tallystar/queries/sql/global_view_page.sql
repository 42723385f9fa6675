-- All headline figures under every selection.
-- uses: measure_totals, measure_kidnapping_pct, measure_top_attack, measure_top_target
-- uses: measure_top_two_attacks
SELECT * EXCLUDE (n_with_outcome, n_bridge_rows)
FROM measure_totals
JOIN measure_kidnapping_pct USING (selection_id)
JOIN measure_top_attack USING (selection_id)
JOIN measure_top_target USING (selection_id)
JOIN measure_top_two_attacks USING (selection_id)
