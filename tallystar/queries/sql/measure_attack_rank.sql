-- All attack types ranked by deaths under every selection, past its own attack list.
-- uses: sliced_incidents, resolved_selections, code_labels
WITH deaths AS (
    SELECT selection_id, attack_type_id AS id, sum(n_kills)::BIGINT AS n_deaths
    FROM sliced_incidents WHERE target_passes GROUP BY ALL
)
SELECT selection_id, id AS attack_type_id, label AS attack_type, n_deaths,
    (rank() OVER (PARTITION BY selection_id ORDER BY coalesce(n_deaths, 0) DESC))::INT
        AS death_rank,
    (coalesce(len(attack_types), 0) = 0 OR list_contains(attack_type_ids, id)) IS TRUE AS visible
FROM resolved_selections
JOIN code_labels ON dimension = 'dim_attack_types'
LEFT JOIN deaths USING (selection_id, id)
