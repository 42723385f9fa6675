-- The reports that cleaning removes, and why.
-- uses: dated_reports, grouped_reports
SELECT src_row_id, 'duplicate' AS reason, first_id AS duplicate_of, n_same_key
FROM grouped_reports WHERE src_row_id > first_id
UNION ALL
SELECT src_row_id, 'impossible_date', NULL, NULL FROM dated_reports WHERE status = 'impossible'
UNION ALL
SELECT src_row_id, 'no_location', NULL, NULL
FROM grouped_reports WHERE src_row_id = first_id AND (country_id IS NULL OR region_id IS NULL)
