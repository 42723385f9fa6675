-- The incidents behind every selection.
-- uses: sliced_incidents
SELECT selection_id, incident_id, date, n_kills
FROM sliced_incidents WHERE attack_passes AND target_passes
