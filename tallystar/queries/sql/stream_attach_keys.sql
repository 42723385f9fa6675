-- Every upsert with the keys of its names.
-- uses: dim_states, dim_cities, dim_groups
SELECT DISTINCT change_id, src_row_id, state_id, city_id, group_name_id,
    (state <> 'Unknown' AND state_id IS NULL OR city <> 'Unknown' AND city_id IS NULL
        OR group_name IS NOT NULL AND group_name_id IS NULL) IS TRUE AS has_new_name
FROM incident_changes
LEFT JOIN dim_states USING (state)
LEFT JOIN dim_cities USING (city)
LEFT JOIN dim_groups USING (group_name)
WHERE change_type <> 'delete'
