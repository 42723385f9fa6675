-- The id that each group name finds.
-- uses: clean_incidents, dim_groups
SELECT group_name_id, group_name
FROM dim_groups WHERE group_name IN (SELECT group_name FROM clean_incidents)
