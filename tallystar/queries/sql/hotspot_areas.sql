-- Areas of touching dense cells, from the closure over all touching pairs.
-- uses: clean_incidents
WITH RECURSIVE placed AS (
    SELECT [floor(4 * latitude)::INT, floor(4 * longitude)::INT] AS cell, country_id, n_kills
    FROM clean_incidents WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
dense AS (SELECT cell FROM placed GROUP BY cell QUALIFY count(*) > avg(count(*)) OVER ()),
touching AS (
    SELECT p.cell AS a, q.cell AS b
    FROM dense p JOIN dense q ON abs(p.cell[1] - q.cell[1]) <= 1 AND abs(p.cell[2] - q.cell[2]) <= 1
),
reach(a, b) AS (
    SELECT a, b FROM touching
    UNION
    SELECT reach.a, touching.b FROM reach JOIN touching ON touching.a = reach.b
)
SELECT area[1] AS cell_lat, area[2] AS cell_lon, count(DISTINCT cell) AS n_cells,
    count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths,
    count(DISTINCT country_id) AS n_countries
FROM placed JOIN (SELECT a AS cell, min(b) AS area FROM reach GROUP BY a) USING (cell)
GROUP BY area
