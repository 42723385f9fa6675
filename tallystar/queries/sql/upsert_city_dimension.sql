-- The city dimension with the change log's new cities.
-- uses: dim_cities
WITH offered AS (
    SELECT city, count(DISTINCT change_id) AS n
    FROM incident_changes WHERE change_type <> 'delete' AND city <> 'Unknown' GROUP BY city
)
SELECT
    coalesce(
        d.city_id,
        coalesce(max(d.city_id) OVER (), 0)
            + row_number() OVER (PARTITION BY d.city_id ORDER BY city)
    ) AS city_id,
    city, d.city_id IS NULL AS is_new, coalesce(n, 0) AS n_changes
FROM dim_cities d FULL JOIN offered USING (city)
