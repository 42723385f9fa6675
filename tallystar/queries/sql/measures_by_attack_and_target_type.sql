-- The headline figures of every visible attack type and target type under every selection.
-- uses: measure_attack_rank, target_ranking, sliced_incidents, bridge_attack_types
WITH types AS (
    SELECT selection_id, 'attack_type' AS axis, attack_type_id AS type_id, attack_type AS label,
        death_rank, visible
    FROM measure_attack_rank
    UNION ALL
    SELECT selection_id, 'target_type', target_type_id, target_type, death_rank::INT, visible
    FROM target_ranking
), contexts AS (
    SELECT * EXCLUDE (visible) FROM types WHERE visible
), narrowed AS (
    SELECT selection_id, axis, type_id, n_kills, attack_type_id, target_type_id, hostkid_outcome_id,
        (SELECT count(*) FROM bridge_attack_types b WHERE b.incident_id = i.incident_id) AS n_slots,
        if(axis = 'attack_type', attack_type_id = type_id, attack_passes) AS attack_in,
        if(axis = 'target_type', target_type_id = type_id, target_passes) AS target_in
    FROM contexts JOIN sliced_incidents i USING (selection_id)
), sums AS (
    SELECT selection_id, axis, type_id,
        nullif(count(*) FILTER (target_in), 0) AS n_incidents,
        (sum(n_kills) FILTER (target_in))::BIGINT AS n_deaths,
        100::DOUBLE * nullif(count(hostkid_outcome_id) FILTER (target_in), 0)
            / sum(n_slots) FILTER (target_in) AS kidnapping_pct,
        sum(n_kills) AS of_all_targets
    FROM narrowed WHERE attack_in GROUP BY ALL
), deaths AS (
    SELECT selection_id, axis, type_id, 'attack_type' AS list, attack_type_id AS rival,
        sum(n_kills) AS deaths
    FROM narrowed WHERE target_in GROUP BY ALL
    UNION ALL
    SELECT selection_id, axis, type_id, 'target_type', target_type_id, sum(n_kills)
    FROM narrowed WHERE attack_in GROUP BY ALL
), rivals AS (
    SELECT selection_id, c.axis, c.type_id, t.axis AS list, t.type_id AS rival, t.label,
        if(t.axis = c.axis, t.type_id = c.type_id, t.visible) AS visible
    FROM contexts c JOIN types t USING (selection_id)
), ranked AS (
    SELECT *, rank() OVER (
        PARTITION BY selection_id, axis, type_id, list ORDER BY coalesce(deaths, 0) DESC) AS place
    FROM rivals LEFT JOIN deaths USING (selection_id, axis, type_id, list, rival)
), podiums AS (
    SELECT selection_id, axis, type_id, list, max(label) FILTER (place = 1) AS winner,
        max(label) FILTER (place = 2) AS runner_up, sum(deaths) FILTER (place <= 2) AS of_both,
        round(100 * max(deaths) / nullif(sum(deaths), 0))::BIGINT AS share
    FROM ranked WHERE visible GROUP BY ALL
)
SELECT contexts.*, n_incidents, n_deaths, kidnapping_pct,
    a.winner AS top_attack, concat(a.share, '% ') AS top_attack_share,
    t.winner AS top_target, concat(t.share, '% ') AS top_target_share,
    concat(a.winner, ' Or ', a.runner_up) AS top_two,
    concat(round(100 * a.of_both / nullif(of_all_targets, 0))::BIGINT, '%') AS top_two_share
FROM contexts
LEFT JOIN sums USING (selection_id, axis, type_id)
LEFT JOIN (FROM podiums WHERE list = 'attack_type') a USING (selection_id, axis, type_id)
LEFT JOIN (FROM podiums WHERE list = 'target_type') t USING (selection_id, axis, type_id)
