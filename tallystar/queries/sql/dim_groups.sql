-- The group dimension.
-- uses: clean_incidents, dim_countries
WITH totals AS (
    SELECT group_name, count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths
    FROM clean_incidents GROUP BY group_name
),
presence AS (
    SELECT group_name, c.country, count(*) AS n
    FROM clean_incidents JOIN dim_countries c USING (country_id)
    WHERE group_name <> 'Unknown'
    GROUP BY ALL
),
homes AS (
    SELECT group_name, first(country ORDER BY n DESC, country NULLS FIRST) AS prevalent_country
    FROM presence GROUP BY group_name
)
SELECT row_number() OVER busiest AS group_name_id, group_name, n_incidents AS n_terror_attacks,
    n_deaths, (row_number() OVER busiest)::INT AS rank_n_terror_attacks,
    (row_number() OVER deadliest)::INT AS rank_n_deaths, prevalent_country
FROM totals LEFT JOIN homes USING (group_name)
WINDOW busiest AS (ORDER BY n_incidents DESC, group_name NULLS FIRST),
    deadliest AS (ORDER BY n_deaths DESC NULLS LAST, group_name NULLS FIRST)
