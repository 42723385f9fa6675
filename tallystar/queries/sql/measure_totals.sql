-- Incidents and deaths under every selection.
-- uses: selected_incidents
SELECT selection_id, nullif(count(incident_id), 0) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths
FROM slicer_selections LEFT JOIN selected_incidents USING (selection_id)
GROUP BY selection_id
