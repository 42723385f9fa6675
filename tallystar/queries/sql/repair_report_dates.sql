-- Every report's date and its status.
-- uses: dated_reports
SELECT src_row_id, month, day, date, status FROM dated_reports
