-- The country dimension.
-- uses: clean_incidents
SELECT country_id, country, rank_terror_attacks
FROM (SELECT DISTINCT country_id, country FROM clean_incidents)
JOIN (
    SELECT country_id, (rank() OVER (ORDER BY count(*) DESC))::INT AS rank_terror_attacks
    FROM clean_incidents GROUP BY country_id
) USING (country_id)
