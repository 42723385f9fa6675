-- Each country's totals, counted afresh from the reports as they stood after every day. Day -1 is
-- the import; the others are numbered by their position in the log.
WITH changes AS (
    SELECT *, dense_rank() OVER (ORDER BY log_day) AS since
    FROM (SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS log_day FROM incident_changes)
),
days AS (SELECT DISTINCT since AS number, log_day FROM changes UNION ALL SELECT -1, NULL),
versions AS (
    SELECT * EXCLUDE (log_day) FROM changes
    UNION ALL BY NAME
    SELECT *, -1 AS since, 'upsert' AS change_type FROM incident_reports
),
standing AS (
    SELECT DISTINCT ON (number, src_row_id) number, v.*,
        CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 0 AND 12 AND day BETWEEN 0 AND 31 THEN
            try_cast(printf('%04d-%02d-%02d', year, greatest(month, 1), greatest(day, 1)) AS DATE)
        END AS date
    FROM days JOIN versions v ON since <= number
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
),
incidents AS (
    SELECT DISTINCT number,
        date, country_id, region_id, state, city, latitude, longitude, summary, attack_type_id,
        attack_type2_id, attack_type3_id, target_type_id, target_subtype_id, group_name,
        weap_type1_id, weap_subtype1_id, weap_type2_id, weap_subtype2_id, weap_detail, n_kills,
        n_wounded, prop_dam_extent_id, prop_value, hostkid_outcome_id
    FROM standing
    WHERE change_type <> 'delete' AND country_id IS NOT NULL AND region_id IS NOT NULL
        AND (date IS NOT NULL OR year IS NULL OR month IS NULL OR day IS NULL)
),
totals AS (
    SELECT country_id, number, count(region_id) AS n_incidents,
        coalesce(sum(n_kills), 0)::BIGINT AS n_deaths
    FROM (
        SELECT country_id, unnest((SELECT list(number) FROM days)) AS number
        FROM (SELECT DISTINCT country_id FROM incidents)
    )
    LEFT JOIN incidents USING (country_id, number)
    GROUP BY country_id, number
)
SELECT country_id, log_day AS day,
    n_incidents - lag(n_incidents, 1, 0) OVER over_time AS incidents_change,
    n_deaths - lag(n_deaths, 1, 0) OVER over_time AS deaths_change, n_incidents, n_deaths
FROM totals JOIN days USING (number)
WINDOW over_time AS (PARTITION BY country_id ORDER BY number)
QUALIFY incidents_change <> 0 OR deaths_change <> 0
