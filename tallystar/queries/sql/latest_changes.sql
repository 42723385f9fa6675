-- The last change of every report.
SELECT DISTINCT ON (src_row_id) * FROM incident_changes ORDER BY changed_at DESC, change_id DESC
