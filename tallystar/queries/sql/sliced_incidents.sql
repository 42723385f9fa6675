-- Per selection, the incidents that pass all lists but those of attack and target types, and
-- whether they pass these two.
-- uses: resolved_selections, calendar_incidents
SELECT selection_id, incident_id, date, calendar_year, n_kills, attack_type_id, target_type_id,
    hostkid_outcome_id,
    (coalesce(len(attack_types), 0) = 0 OR list_contains(attack_type_ids, attack_type_id))
        IS TRUE AS attack_passes,
    (coalesce(len(target_types), 0) = 0 OR list_contains(target_type_ids, target_type_id))
        IS TRUE AS target_passes
FROM resolved_selections JOIN calendar_incidents
    ON (coalesce(len(years), 0) = 0 OR list_contains(years, calendar_year))
    AND (coalesce(len(regions), 0) = 0 OR list_contains(region_ids, region_id))
    AND (coalesce(len(countries), 0) = 0 OR list_contains(country_ids, country_id))
    AND (coalesce(len(states), 0) = 0 OR list_contains(states, state))
    AND (coalesce(len(cities), 0) = 0 OR list_contains(cities, city))
    AND (coalesce(len(weapon_types), 0) = 0 OR list_contains(weap_type_ids, weap_type1_id))
    AND (coalesce(len(group_names), 0) = 0 OR list_contains(group_names, group_name))
