-- Each country's deadliest incident among all of them.
-- uses: clean_incidents
SELECT DISTINCT ON (country_id) country_id, incident_id, date, city, group_name, n_kills,
    passed_over,
    max(n_kills) FILTER (NOT passed_over) OVER (PARTITION BY country_id) AS n_kills_shown
FROM (
    SELECT *, city IS NULL OR attack_type_id IS NULL OR weap_type1_id IS NULL AS passed_over
    FROM clean_incidents
)
ORDER BY n_kills DESC NULLS LAST, incident_id
