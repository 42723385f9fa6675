-- The leading attack type and its share of deaths under every selection.
-- uses: measure_attack_rank
SELECT selection_id, max(attack_type) FILTER (death_rank = 1) AS top_attack,
    concat(round(100 * max(n_deaths) / nullif(sum(n_deaths), 0))::BIGINT, '% ') AS top_attack_share
FROM slicer_selections
LEFT JOIN (SELECT * FROM measure_attack_rank WHERE visible) USING (selection_id)
GROUP BY selection_id
