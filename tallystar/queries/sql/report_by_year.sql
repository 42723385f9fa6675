-- Totals per selection and calendar year.
-- uses: sliced_incidents
SELECT selection_id, calendar_year AS year,
    count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths
FROM sliced_incidents WHERE attack_passes AND target_passes GROUP BY ALL
