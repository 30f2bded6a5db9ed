import pytest

from homescope import jobs
from homescope.plans import census as C
from homescope.plans import recommend as R
from tests.oracle import assert_same

RECOMMEND = [
    ("validate_requests", R.VALIDATE_REQUESTS_SQL),
    ("resolve_metro", R.RESOLVE_METRO_SQL),
    ("encode_preferences", R.ENCODE_PREFERENCES_SQL),
    ("recommend_zip_batch", R.RECOMMEND_ZIP_BATCH_SQL),
    ("zip_image_url", R.ZIP_IMAGE_URL_SQL),
    ("request_status_summary", R.REQUEST_STATUS_SUMMARY_SQL),
    ("recommendation_popularity", R.RECOMMENDATION_POPULARITY_SQL),
    ("label_popularity", R.LABEL_POPULARITY_SQL),
    ("metro_directory", R.METRO_DIRECTORY_SQL),
    ("option_catalog", R.OPTION_CATALOG_SQL),
    ("metro_options", R.METRO_OPTIONS_SQL),
    ("combine_predictions", R.COMBINE_PREDICTIONS_SQL),
    ("dictionary_conflicts", R.DICTIONARY_CONFLICTS_SQL),
    ("metro_title_conflicts", R.METRO_TITLE_CONFLICTS_SQL),
    ("grid_coverage", R.GRID_COVERAGE_SQL),
]

CENSUS = [
    ("census_long", C.CENSUS_LONG_SQL),
    ("rank_metrics", C.RANK_METRICS_SQL),
    ("census_rank_report", C.CENSUS_RANK_REPORT_SQL),
    ("metric_leaderboard", C.METRIC_LEADERBOARD_SQL),
    ("metro_zip_count", C.METRO_ZIP_COUNT_SQL),
    ("metro_years", C.METRO_YEARS_SQL),
    ("census_metric_range", C.CENSUS_METRIC_RANGE_SQL),
    ("census_completeness", C.CENSUS_COMPLETENESS_SQL),
    ("metro_year_census_summary", C.METRO_YEAR_CENSUS_SUMMARY_SQL),
    ("rank_movement", C.RANK_MOVEMENT_SQL),
    ("census_snapshot_consistency", C.CENSUS_SNAPSHOT_CONSISTENCY_SQL),
    ("recommendation_rank_trend", C.recommendation_rank_trend_sql(R.RECOMMEND_ZIP_BATCH_SQL)),
]


@pytest.mark.parametrize("name,sql", RECOMMEND + CENSUS, ids=[n for n, _ in RECOMMEND + CENSUS])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    src = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, src), sql, src)
