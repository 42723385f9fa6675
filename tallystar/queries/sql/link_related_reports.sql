-- Clusters of like incidents, from all their pairs and the closure over those.
-- uses: clean_incidents
WITH RECURSIVE points AS (
    SELECT src_row_id, country_id, attack_type_id, target_type_id, date,
        radians(latitude) AS lat, radians(longitude) AS lon
    FROM clean_incidents WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
links AS (
    SELECT p.src_row_id AS a, q.src_row_id AS b
    FROM points p JOIN points q USING (country_id, attack_type_id, target_type_id)
    WHERE p.src_row_id <> q.src_row_id AND abs(p.date - q.date) <= 1
        AND 2 * 6371 * asin(least(1, sqrt(
            sin((p.lat - q.lat) / 2) ^ 2 + cos(p.lat) * cos(q.lat) * sin((p.lon - q.lon) / 2) ^ 2
        ))) <= 5
),
reach(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS src_row_id, min(b) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY a
