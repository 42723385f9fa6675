-- All headline figures for every country and calendar year.
-- uses: calendar_incidents, bridge_attack_types, code_labels
WITH placed AS (
    SELECT *, dense_rank() OVER (ORDER BY country_id, calendar_year) AS context
    FROM calendar_incidents
    JOIN (SELECT incident_id, count(*) AS n_types FROM bridge_attack_types GROUP BY ALL)
        USING (incident_id)
),
contexts AS (
    SELECT context, country_id, calendar_year AS year,
        count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths,
        100::DOUBLE * nullif(count(hostkid_outcome_id), 0) / sum(n_types) AS kidnapping_pct
    FROM placed GROUP BY context, country_id, calendar_year
),
deaths(context, dimension, id, dead) AS (
    SELECT context, 'dim_attack_types', attack_type_id, sum(n_kills) FROM placed GROUP BY ALL
    UNION ALL
    SELECT context, 'dim_target_types', target_type_id, sum(n_kills) FROM placed GROUP BY ALL
),
ranked AS (
    SELECT context, dimension, label, dead,
        rank() OVER (PARTITION BY context, dimension ORDER BY coalesce(dead, 0) DESC) AS place
    FROM contexts
    JOIN code_labels ON dimension IN ('dim_attack_types', 'dim_target_types')
    LEFT JOIN deaths USING (context, dimension, id)
),
leaders AS (
    SELECT context, dimension, max(label) FILTER (place = 1) AS winner,
        max(label) FILTER (place = 2) AS runner_up, sum(dead) FILTER (place <= 2) AS of_both,
        concat(round(100 * max(dead) / nullif(sum(dead), 0))::BIGINT, '% ') AS share
    FROM ranked GROUP BY context, dimension
)
SELECT c.* EXCLUDE (context), a.winner AS top_attack, coalesce(a.share, '% ') AS top_attack_share,
    t.winner AS top_target, coalesce(t.share, '% ') AS top_target_share,
    concat(a.winner, ' Or ', a.runner_up) AS top_two,
    concat(round(100 * a.of_both / nullif(n_deaths, 0))::BIGINT, '%') AS top_two_share
FROM contexts c
LEFT JOIN leaders a ON a.context = c.context AND a.dimension = 'dim_attack_types'
LEFT JOIN leaders t ON t.context = c.context AND t.dimension = 'dim_target_types'
