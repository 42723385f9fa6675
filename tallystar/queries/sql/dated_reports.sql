-- The reports with repaired month and day, their date and how far it can be trusted.
SELECT * EXCLUDE (had_zero),
    CASE WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'missing'
         WHEN date IS NULL THEN 'impossible'
         WHEN had_zero THEN 'repaired'
         ELSE 'exact' END AS status
FROM (
    SELECT *,
        CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
             THEN try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) END AS date
    FROM (
        SELECT * REPLACE (if(month = 0, 1, month) AS month, if(day = 0, 1, day) AS day),
            r.month = 0 OR r.day = 0 AS had_zero
        FROM incident_reports r
    )
)
