-- How each group's hostage-takings end.
-- uses: clean_incidents
SELECT group_name, hostkid_outcome_id, count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths,
    100::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY group_name) AS pct_of_group,
    100::DOUBLE * sum(count(*)) OVER (PARTITION BY hostkid_outcome_id) / sum(count(*)) OVER ()
        AS pct_overall
FROM clean_incidents WHERE hostkid_outcome_id IS NOT NULL GROUP BY group_name, hostkid_outcome_id
