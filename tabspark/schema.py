"""Column names and fixed vocabularies of the district study tables."""

from __future__ import annotations

KEY = "block_id"
COUNTY = "county_id"
LOADED_AT = "loaded_at"
UPDATED_AT = "updated_at"
TARGET = "median_house_value"
CATEGORY = "ocean_proximity"

# The eight numeric study features, in table order.
FEATURES = [
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
]
SORTED_FEATURES = sorted(FEATURES)
NUMERIC = FEATURES + [TARGET]
STUDY_COLUMNS = FEATURES + [TARGET, CATEGORY]
DISTRICT_COLUMNS = [KEY, COUNTY] + STUDY_COLUMNS + [LOADED_AT]

# The five standard ocean_proximity spellings, each with the suffix of its
# indicator column, in indicator order; a sixth indicator catches the rest.
STANDARD_CATEGORIES = [
    ("<1H OCEAN", "1h_ocean"),
    ("INLAND", "inland"),
    ("ISLAND", "island"),
    ("NEAR BAY", "near_bay"),
    ("NEAR OCEAN", "near_ocean"),
]
STANDARD_VALUES = [value for value, _ in STANDARD_CATEGORIES]
OTHER_INDICATOR = f"{CATEGORY}_other"
INDICATORS = [f"{CATEGORY}_{suffix}" for _, suffix in STANDARD_CATEGORIES] + [OTHER_INDICATOR]
DEFAULT_INDICATOR = f"{CATEGORY}_1h_ocean"

SCALERS = ["standard", "min_max", "robust"]

DISTRICTS_DDL = (
    "block_id bigint, county_id int, longitude double, latitude double, "
    "housing_median_age double, total_rooms double, total_bedrooms double, "
    "population double, households double, median_income double, "
    "median_house_value double, ocean_proximity string, loaded_at timestamp"
)


def indicator_for_value(value: str) -> str | None:
    """Cleaned indicator column of a standard category value, if any."""
    for standard, suffix in STANDARD_CATEGORIES:
        if value == standard:
            return f"{CATEGORY}_{suffix}"
    return None
