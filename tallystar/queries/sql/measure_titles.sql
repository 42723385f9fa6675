-- The single chosen country, group and year of every selection, and its titles.
-- uses: dim_countries, dim_groups, dim_dates
WITH chosen AS (
    SELECT selection_id,
        (SELECT if(count(DISTINCT [country]) = 1, max(country), NULL) FROM dim_countries
            WHERE coalesce(len(countries), 0) = 0 OR list_contains(countries, country)) AS c,
        (SELECT if(count(DISTINCT [group_name]) = 1, max(group_name), NULL) FROM dim_groups
            WHERE coalesce(len(group_names), 0) = 0 OR list_contains(group_names, group_name)) AS g,
        (SELECT if(count(DISTINCT [year]) = 1, max(year), NULL) FROM dim_dates
            WHERE coalesce(len(years), 0) = 0 OR list_contains(years, year)) AS y,
        (SELECT count(country) > 1 FROM dim_countries
            WHERE coalesce(len(countries), 0) = 0 OR list_contains(countries, country)) AS many
    FROM slicer_selections
)
SELECT selection_id, c AS selected_country, g AS selected_group, y AS selected_year,
    if(many, 'Terror Attacks Globally by City', concat('Terror Attacks in ', c, ' by City'))
        AS city_title,
    if(many, 'Terror Attacks Globally by Year', concat('Terror Attacks in ', c, ' by Year'))
        AS year_title,
    if(many, concat(g, ' Deaths and Terror Attacks by Year'), year_title) AS group_year_title,
    concat(g, ' Analysis') AS group_title,
    concat('Incident Analysis in ', c) AS country_title
FROM chosen
