-- Each group's deadliest incident.
-- uses: group_leaders, dim_groups, dim_cities
SELECT group_name_id, incident_id, country_id, date, city_id, n_kills, summary
FROM group_leaders LEFT JOIN dim_groups USING (group_name) LEFT JOIN dim_cities USING (city)
