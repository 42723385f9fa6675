-- The incidents with the year that the calendar gives their date.
-- uses: clean_incidents, dim_dates
SELECT i.*, d.year AS calendar_year
FROM clean_incidents i LEFT JOIN dim_dates d ON d.date = i.date
