-- The rows that reach each cleaning rule, and those that it affects.
-- uses: dated_reports, grouped_reports
WITH survivors AS (SELECT * FROM grouped_reports WHERE src_row_id = first_id),
located AS (SELECT * FROM survivors WHERE country_id IS NOT NULL AND region_id IS NOT NULL),
rules(step, rule, n_in, n_affected) AS (
    SELECT 1, 'month_zero', count(*), count(*) FILTER (month = 0) FROM incident_reports
    UNION ALL
    SELECT 2, 'day_zero', count(*), count(*) FILTER (day = 0) FROM incident_reports
    UNION ALL
    SELECT 3, 'impossible_date', count(*), count(*) FILTER (status = 'impossible')
    FROM dated_reports
    UNION ALL
    SELECT 4, 'duplicate', count(*), count(*) FILTER (src_row_id > first_id) FROM grouped_reports
    UNION ALL
    SELECT 5, 'state_unknown', count(*), count(*) FILTER (state = 'Unknown') FROM survivors
    UNION ALL
    SELECT 6, 'city_unknown', count(*), count(*) FILTER (city = 'Unknown') FROM survivors
    UNION ALL
    SELECT 7, 'no_location', count(*), count(*) FILTER (country_id IS NULL OR region_id IS NULL)
    FROM survivors
    UNION ALL
    SELECT 8, 'negative_value', count(*), count(*) FILTER (prop_value < 0) FROM located
    UNION ALL
    SELECT 9, 'extent_recoded', count(*), count(*) FILTER (
        prop_dam_extent = 'Minor (likely < $1 million)' AND prop_dam_extent_id IS DISTINCT FROM 3
    )
    FROM located
)
SELECT *, n_in - if(step IN (3, 4, 7), n_affected, 0) AS n_out FROM rules
