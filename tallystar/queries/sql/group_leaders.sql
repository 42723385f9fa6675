-- The whole deadliest incident of each group.
-- uses: clean_incidents
SELECT DISTINCT ON (group_name) *
FROM clean_incidents ORDER BY n_kills DESC NULLS LAST, incident_id
