-- The report behind each group's deadliest incident.
-- uses: group_leaders
SELECT group_name, src_row_id, date, country_id, n_kills, summary FROM group_leaders
