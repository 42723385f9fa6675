-- The leading target type and its share of deaths under every selection.
-- uses: target_ranking
SELECT selection_id, max(target_type) FILTER (death_rank = 1) AS top_target,
    concat(round(100 * max(n_deaths) / nullif(sum(n_deaths), 0))::BIGINT, '% ') AS top_target_share
FROM slicer_selections
LEFT JOIN (SELECT * FROM target_ranking WHERE visible) USING (selection_id)
GROUP BY selection_id
