-- Every version of every report with its period of validity.
WITH versions AS (
    SELECT src_row_id,
        (row_number() OVER (PARTITION BY src_row_id ORDER BY changed_at, change_id))::INT
            AS version,
        change_id, changed_at AS valid_from, change_type = 'delete' AS deleted, country_id,
        group_name, n_kills
    FROM (SELECT DISTINCT ON (change_id) * FROM incident_changes)
    UNION ALL
    SELECT src_row_id, 0, NULL, NULL, false, country_id, group_name, n_kills FROM incident_reports
)
SELECT src_row_id, version, change_id, valid_from,
    lead(valid_from) OVER (PARTITION BY src_row_id ORDER BY version) AS valid_to, deleted,
    version = max(version) OVER (PARTITION BY src_row_id) AND NOT deleted AS is_current,
    country_id, group_name, n_kills
FROM versions
