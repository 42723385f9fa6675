-- Countries and groups, placed by their deadliest incident.
-- uses: fact_deadliest_by_country, fact_deadliest_by_group, dim_groups
SELECT board, rank() OVER (PARTITION BY board ORDER BY n_kills DESC NULLS LAST) AS place, name,
    date, n_kills
FROM (
    SELECT 'country' AS board, country AS name, date, n_kills FROM fact_deadliest_by_country
    UNION ALL
    SELECT 'group', group_name, date, n_kills
    FROM fact_deadliest_by_group LEFT JOIN dim_groups USING (group_name_id)
)
