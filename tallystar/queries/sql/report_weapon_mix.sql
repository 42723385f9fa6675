-- The rows of the weapon bridge that each selection's city and weapon lists pass.
-- uses: resolved_selections, bridge_weapon_types, dim_cities
SELECT selection_id, weap_type_id, weap_subtype_id, count(*) AS n_uses
FROM bridge_weapon_types
LEFT JOIN dim_cities USING (city_id)
JOIN resolved_selections
    ON (coalesce(len(cities), 0) = 0 OR list_contains(cities, city))
    AND (coalesce(len(weapon_types), 0) = 0 OR list_contains(weap_type_ids, weap_type_id))
GROUP BY ALL
