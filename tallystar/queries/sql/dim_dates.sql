-- The calendar.
SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    (dayofweek(date) + 1)::INT AS weekday_num, dayname(date) AS weekday_name
FROM (SELECT DATE '1970-01-02' + n::INT AS date FROM range(18992) AS days(n))
