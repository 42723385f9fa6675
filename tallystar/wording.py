"""Dashboard text templates. ``{}`` is a placeholder; leading/trailing spaces are intentional."""

# Page and chart titles.
COUNTRY_PAGE = "Incident Analysis in {}"
GROUP_PAGE = "{} Analysis"
WORLD_BY_CITY = "Terror Attacks Globally by City"
WORLD_BY_YEAR = "Terror Attacks Globally by Year"
COUNTRY_BY_CITY = "Terror Attacks in {} by City"
COUNTRY_BY_YEAR = "Terror Attacks in {} by Year"
GROUP_BY_YEAR = "{} Deaths and Terror Attacks by Year"

# Deadliest-incident cards.
COUNTRY_CARD = "Deadliest Terror Attack in {}"
GROUP_CARD = "Deadliest Terror Attack by {}"
CARD_CITY = "City: {}"
CARD_DATE = " {}"
CARD_DEATHS = "Deaths: {}"

# Country card fallbacks for a missing summary, and for the details when there are no deaths.
NO_SUMMARY = "No Summary Available"
NOT_APPLICABLE = "N/A"

# Headline metrics.
LEADER_SHARE = "{}% "
TOP_TWO = "{} Or {}"
TOP_TWO_SHARE = "{}%"
