-- Every calendar day with its totals.
-- uses: clean_incidents, dim_dates
SELECT d.*, count(incident_id) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths
FROM dim_dates d LEFT JOIN clean_incidents i ON i.date = d.date
GROUP BY ALL
