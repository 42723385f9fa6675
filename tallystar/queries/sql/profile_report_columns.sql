-- Nulls, distinct values, placeholders and text lengths of every raw column.
WITH kinds AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE SELECT * FROM incident_reports)
),
cells AS (
    SELECT column_name, cell, 1 AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM incident_reports)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(present) - count(cell) AS n_null,
    count(DISTINCT if(NOT is_text AND cell = '-0.0', '0.0', cell)) AS n_distinct,
    count(*) FILTER (
        CASE WHEN is_text THEN cell = 'Unknown'
             WHEN column_name IN ('month', 'day') THEN cell = '0'
             ELSE try_cast(cell AS DOUBLE) IN (-9, -99) END
    ) AS n_placeholder,
    (max(length(cell)) FILTER (is_text))::INT AS max_length
FROM kinds LEFT JOIN cells USING (column_name)
GROUP BY column_name
