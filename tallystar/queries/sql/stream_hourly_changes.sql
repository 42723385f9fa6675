-- The changes made in every UTC hour.
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start, count(*) AS n_changes,
    count(*) FILTER (change_type = 'delete') AS n_deletes,
    count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS n_late,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT ON (change_id) * FROM incident_changes)
GROUP BY hour_start
