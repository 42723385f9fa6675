-- The country card under every selection.
-- uses: dim_countries, fact_deadliest_by_country
SELECT selection_id, concat('Deadliest Terror Attack in ', chosen) AS card_title,
    concat('City: ', city) AS card_city,
    concat(' ', strftime(date, '%-m/%-d/'), year(date)) AS card_date,
    concat('Deaths: ', n_kills) AS card_deaths
FROM slicer_selections
LEFT JOIN (
    SELECT selection_id, if(count(DISTINCT [c.country]) = 1, max(c.country), NULL) AS chosen,
        max(city) AS city, max(date) AS date, max(n_kills) AS n_kills
    FROM slicer_selections
    JOIN dim_countries c ON coalesce(len(countries), 0) = 0 OR list_contains(countries, c.country)
    LEFT JOIN fact_deadliest_by_country USING (country_id)
    GROUP BY selection_id
) USING (selection_id)
