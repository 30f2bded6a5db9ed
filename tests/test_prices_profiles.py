import pytest
from pyspark.sql import functions as F

from homescope import jobs
from homescope.plans import prices as P
from homescope.plans import profiles as Z
from homescope.plans import recommend as R
from tests.oracle import assert_same

SCORED = R.RECOMMEND_ZIP_BATCH_SQL

CASES = [
    ("price_history", P.PRICE_HISTORY_SQL),
    ("price_trend_report", P.PRICE_TREND_REPORT_SQL),
    ("hpi_series", P.HPI_SERIES_SQL),
    ("hpi_range", P.HPI_RANGE_SQL),
    ("zip_price_change", P.zip_price_change_sql(SCORED)),
    ("recommendation_price_context", P.recommendation_price_context_sql(SCORED)),
    ("price_change_consistency", P.PRICE_CHANGE_CONSISTENCY_SQL),
    ("zip_price_growth", P.ZIP_PRICE_GROWTH_SQL),
    ("metro_hpi_by_year", P.METRO_HPI_BY_YEAR_SQL),
    ("price_change_rank", P.PRICE_CHANGE_RANK_SQL),
    ("yelp_zip_enrichment", Z.YELP_ZIP_ENRICHMENT_SQL),
    ("business_density", Z.BUSINESS_DENSITY_SQL),
    ("area_facts", Z.AREA_FACTS_SQL),
    ("zip_profile", Z.ZIP_PROFILE_SQL),
    ("metro_profile", Z.METRO_PROFILE_SQL),
    ("metro_profile_mean", Z.METRO_PROFILE_MEAN_SQL),
    ("zip_scorecard", Z.ZIP_SCORECARD_SQL),
    ("recommendation_scorecard", Z.recommendation_scorecard_sql(SCORED)),
    ("school_rating_summary", Z.SCHOOL_RATING_SUMMARY_SQL),
    ("metro_scorecard_summary", Z.METRO_SCORECARD_SUMMARY_SQL),
    ("request_funnel_daily", R.REQUEST_FUNNEL_DAILY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    src = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, src), sql, src)


def test_price_context_of_a_large_metro_is_spread_over_tasks(spark):
    history = spark.range(0, 20_000, 1, 1).selectExpr(
        "1 as cbsa", "lpad(id div 10, 5, '0') as zipcode", "cast(2000 + id % 10 as int) as years",
        "cast(id as double) as hpi")
    focus = history.select("zipcode").where("zipcode < '00600'").distinct()
    found = P.recommendation_price_context(history, focus)
    shares = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 600 * 20_000 and max(shares) < sum(shares) / 4
    assert found.where("is_focus").count() == 600 * 10
