-- Each known group's spells of activity.
-- uses: clean_incidents
SELECT group_name, min(date) AS first_date, max(date) AS last_date,
    count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths,
    count(DISTINCT country_id) AS n_countries
FROM (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY group_name ORDER BY date) AS campaign
    FROM (
        SELECT *, date - lag(date) OVER (PARTITION BY group_name ORDER BY date) AS gap
        FROM clean_incidents WHERE date IS NOT NULL AND group_name <> 'Unknown'
    )
)
GROUP BY group_name, campaign
