-- Every country's totals, rank and card.
-- uses: clean_incidents, fact_deadliest_by_country
SELECT c.*, concat('Deadliest Terror Attack in ', c.country) AS card_title,
    concat('City: ', max(city)) AS card_city,
    concat(' ', strftime(max(date), '%-m/%-d/'), year(max(date))) AS card_date,
    concat('Deaths: ', max(n_kills)) AS card_deaths
FROM (
    SELECT country_id, max(country) AS country,
        count(*) AS n_incidents, sum(n_kills)::BIGINT AS n_deaths,
        (rank() OVER (ORDER BY count(*) DESC))::INT AS rank_terror_attacks
    FROM clean_incidents GROUP BY country_id
) c
LEFT JOIN fact_deadliest_by_country d ON d.country_id = c.country_id
GROUP BY ALL
