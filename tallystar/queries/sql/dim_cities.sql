-- The city dimension: a name's id is the position of its first incident in name order.
-- uses: clean_incidents
SELECT min(place) AS city_id, city
FROM (
    SELECT city, row_number() OVER (ORDER BY city) AS place
    FROM clean_incidents WHERE city IS NOT NULL
)
GROUP BY city
