import pytest

from homescope import jobs
from homescope.plans import places as L
from homescope.plans import recommend as R
from homescope.sources import curate as Q
from homescope.streaming import listings as SL
from homescope.streaming import requests as SR
from tests.oracle import assert_same

CASES = [
    ("listing_upsert", L.LISTING_UPSERT_SQL),
    ("sample_listings", L.SAMPLE_LISTINGS_SQL),
    ("top_businesses", L.TOP_BUSINESSES_SQL),
    ("business_map_points", L.BUSINESS_MAP_POINTS_SQL),
    ("zip_listing_supply", L.ZIP_LISTING_SUPPLY_SQL),
    ("zip_key_audit", Q.ZIP_KEY_AUDIT_SQL),
    ("load_curated_tables", Q.LOAD_CURATED_TABLES_SQL),
    ("listing_stream_current", L.LISTING_UPSERT_SQL),
    ("recommend_zip_stream", R.RECOMMEND_ZIP_BATCH_SQL),
    ("request_volume_windows", SR.REQUEST_VOLUME_WINDOWS_SQL),
    ("listing_arrivals_daily", SL.LISTING_ARRIVALS_DAILY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    src = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, src), sql, src)
