-- The two known groups with most incidents.
-- uses: dim_groups
SELECT (row_number() OVER (ORDER BY group_name_id))::INT AS "position", group_name,
    n_terror_attacks AS n_incidents, n_deaths, prevalent_country
FROM dim_groups WHERE group_name <> 'Unknown' QUALIFY "position" <= 2
