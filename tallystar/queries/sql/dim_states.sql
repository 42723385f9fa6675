-- The state dimension: a name's id is the position of its first incident in name order.
-- uses: clean_incidents
SELECT min(place) AS state_id, state
FROM (
    SELECT state, row_number() OVER (ORDER BY state) AS place
    FROM clean_incidents WHERE state IS NOT NULL
)
GROUP BY state
