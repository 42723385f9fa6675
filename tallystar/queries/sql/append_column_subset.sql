-- Reports and changes in one table, each with the columns that it supplies.
SELECT src_row_id, change_id, changed_at, NULL::INT AS year, NULL::INT AS country_id,
    n_kills::BIGINT AS n_kills, NULL::VARCHAR AS note
FROM incident_changes
UNION ALL BY NAME
SELECT src_row_id, year, country_id, n_kills FROM incident_reports
