"""Fixed vocabularies of the dashboard: preference fields, metrics and labels."""

from __future__ import annotations

from homescope.schemas import GRID_CODE_COLUMNS

# The eleven preference fields of the form, in grid order: request column,
# dictionary it is encoded with, and the prediction-grid column it matches.
# The first nine use the global ``mapping`` types; price and age use the
# metro's own bands in ``mapping_metro`` (kind 'price' / 'age').
PREFERENCES = [
    ("income", "Income", "majority_income_dummy"),
    ("education", "Education", "majority_education_dummy"),
    ("home_type", "HomeType", "hometype_dummy"),
    ("family", "Family", "family_type_dummy"),
    ("bedroom", "Bedroom", "bedroom_bucket_dummy"),
    ("sqft", "Sqft", "sqft_buckets_dummy"),
    ("year_built", "Yearbuilt", "yearbuilt_buckets_dummy"),
    ("school", "School", "overall_education_score_dummy"),
    ("centrality", "Centrality", "centrality_index_dummy"),
    ("price", "price", "price_dummy"),
    ("age", "age", "median_age_dummy"),
]
PREFERENCE_FIELDS = [field for field, _, _ in PREFERENCES]
GLOBAL_PREFERENCES = PREFERENCES[:9]
METRO_PREFERENCES = PREFERENCES[9:]
assert [grid for _, _, grid in PREFERENCES] == GRID_CODE_COLUMNS

# The nine dictionary types the form offers (the mapping may hold others).
FORM_TYPES = ["Bedroom", "Centrality", "Education", "Family", "HomeType", "Income",
              "School", "Sqft", "Yearbuilt"]
METRO_KINDS = ["price", "age"]

# The seven ranked census metrics with the labels the dashboard shows.
CENSUS_METRICS = [
    ("unemployment_rate_final", "Unemployment Rate (%)"),
    ("total_population_final", "Total Population"),
    ("mean_travel_time_to_work_minutes_final", "Commute Time (Min)"),
    ("mean_household_income_dollars_final", "Household Income (USD)"),
    ("percent_population_work_from_home_final", "WFH Rate (%)"),
    ("percent_family_households_final", "Family-Friendliness (%)"),
    ("median_age_final", "Median Age"),
]
CENSUS_METRIC_COLUMNS = [m for m, _ in CENSUS_METRICS]
# Metrics kept as fractions and shown as percentages.
RATE_METRICS = ["unemployment_rate_final", "percent_population_work_from_home_final",
                "percent_family_households_final"]
CENSUS_YEARS = list(range(2016, 2021))

# The five snapshot columns compared with the panel's 2020 year.
SNAPSHOT_METRICS = [
    "unemployment_rate_final", "mean_travel_time_to_work_minutes_final",
    "mean_household_income_dollars_final", "percent_family_households_final",
    "median_age_final",
]

# Chart padding factors: census bars and the price index line chart.
CENSUS_LOWER_PAD, CENSUS_UPPER_PAD = 0.9999, 1.001
HPI_LOWER_PAD, HPI_UPPER_PAD = 0.99999, 1.001

# The eighteen profile measures, in display order.
PROFILE_MEASURES = [
    "pct_fam", "val_age", "val_ind", "pct_unemp", "ind_com", "ind_walk", "ind_trf",
    "ind_yelp", "pct_yelp", "avg_bd", "avg_bt", "avg_y", "avg_spft", "avg_price",
    "avg_inc", "el", "md", "hi",
]

# Scorecard metrics in card order with the direction the dashboard colours good.
SCORECARD_METRICS = [
    ("val_age", "neutral"), ("ind_walk", "higher"), ("avg_inc", "higher"),
    ("ind_trf", "lower"), ("pct_unemp", "lower"), ("ind_yelp", "higher"),
    ("ind_com", "lower"), ("pct_yelp", "higher"), ("avg_bd", "higher"),
    ("avg_price", "higher"), ("avg_bt", "higher"), ("el", "higher"),
    ("avg_y", "higher"), ("md", "higher"), ("avg_spft", "higher"), ("hi", "higher"),
]

# Business search terms the dashboard lists, and list sizes.
BUSINESS_TERMS = ["food", "fun"]
TOP_BUSINESSES = 10
SAMPLE_LISTINGS = 10

# Default host of the ZIP map images.
IMAGE_PREFIX = "https://img.example.org/zip/"
