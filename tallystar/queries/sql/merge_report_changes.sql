-- The raw reports after all changes.
-- uses: latest_changes
SELECT *, NULL::BIGINT AS last_change_id
FROM incident_reports WHERE src_row_id NOT IN (SELECT src_row_id FROM latest_changes)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at), change_id
FROM latest_changes WHERE change_type <> 'delete'
