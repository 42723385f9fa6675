-- The two leading attack types and their share of the deaths among all targets.
-- uses: measure_attack_rank, sliced_incidents
SELECT selection_id, concat(winner, ' Or ', runner_up) AS top_two,
    concat(round(100 * of_both / nullif(of_all, 0))::BIGINT, '%') AS top_two_share
FROM slicer_selections
LEFT JOIN (
    SELECT selection_id, max(attack_type) FILTER (death_rank = 1) AS winner,
        max(attack_type) FILTER (death_rank = 2) AS runner_up,
        sum(n_deaths) FILTER (death_rank <= 2) AS of_both
    FROM measure_attack_rank WHERE visible GROUP BY selection_id
) USING (selection_id)
LEFT JOIN (
    SELECT selection_id, sum(n_kills) AS of_all
    FROM sliced_incidents WHERE attack_passes GROUP BY selection_id
) USING (selection_id)
