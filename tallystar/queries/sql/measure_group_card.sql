-- The group card under every selection.
-- uses: group_leaders, selected_incidents
SELECT s.selection_id,
    concat('Deadliest Terror Attack by ', if(count(*) = 1, max(group_name), NULL)) AS card_title,
    concat('City: ', max(g.city)) AS card_city,
    concat(' ', strftime(max(g.date), '%-m/%-d/'), year(max(g.date))) AS card_date,
    concat('Deaths: ', max(g.n_kills)) AS card_deaths,
    max(summary) FILTER (p.incident_id IS NOT NULL) AS card_summary
FROM slicer_selections s
LEFT JOIN group_leaders g
    ON coalesce(len(group_names), 0) = 0 OR list_contains(group_names, group_name)
LEFT JOIN selected_incidents p ON p.selection_id = s.selection_id AND p.incident_id = g.incident_id
GROUP BY s.selection_id
