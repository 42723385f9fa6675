-- The three countries with most incidents.
-- uses: country_view_page
SELECT (row_number() OVER (ORDER BY n_incidents DESC, country NULLS FIRST, country_id))::INT
        AS "position",
    country_id, country, n_incidents, n_deaths
FROM country_view_page QUALIFY "position" <= 3
