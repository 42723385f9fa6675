-- The latest state of every changed report.
-- uses: latest_changes
SELECT src_row_id, change_id, changed_at, change_type = 'delete' AS deleted, country_id, city,
    group_name, n_kills
FROM latest_changes
