-- Every named group's totals, ranks and card.
-- uses: dim_groups, group_leaders
SELECT g.* EXCLUDE (group_name_id), concat(g.group_name, ' Analysis') AS page_title,
    concat('Deadliest Terror Attack by ', g.group_name) AS card_title,
    concat('City: ', city) AS card_city,
    concat(' ', strftime(date, '%-m/%-d/'), year(date)) AS card_date,
    concat('Deaths: ', n_kills) AS card_deaths,
    summary AS card_summary
FROM dim_groups g JOIN group_leaders l ON l.group_name = g.group_name
