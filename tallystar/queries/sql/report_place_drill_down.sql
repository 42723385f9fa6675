-- Totals at every level of the place hierarchy.
-- uses: clean_incidents
SELECT (4 - bit_count(grouping(region_id, country_id, state, city)))::INT AS depth,
    region_id, country_id, state, city, count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths
FROM clean_incidents GROUP BY ROLLUP (region_id, country_id, state, city) HAVING count(*) > 0
