"""Nearest grid keys, similar ZIPs, listing history, supply over time and matching homes."""

import datetime
import random

import pytest

from homescope import jobs
from homescope.plans import alternatives as A
from homescope.plans import homes as H
from homescope.plans import profiles as Z
from homescope.plans import recommend as R
from homescope.sources.tables import Tables
from tests.oracle import assert_same, duck

QUERIES = [
    ("similar_zips", A.similar_zips_sql(Z.ZIP_PROFILE_SQL)),
    ("listing_history", H.LISTING_HISTORY_SQL),
    ("homes_at_submission", H.homes_at_submission_sql(R.RECOMMEND_ZIP_BATCH_SQL)),
    ("matching_homes", H.matching_homes_sql(R.RECOMMEND_ZIP_BATCH_SQL)),
]


@pytest.mark.parametrize("name,sql", QUERIES, ids=[n for n, _ in QUERIES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    source = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, source), sql, source)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_fewest_changes(spark, request, folder):
    """The distance equals a comparison with the whole grid, and the named key is in the grid."""
    source = request.getfixturevalue(folder)
    found = jobs.relaxed_preferences(spark, source).cache()
    assert_same(found.select("request_id", "cbsa", "changes"), A.relaxed_changes_sql(R.ENCODE_PREFERENCES_SQL), source)
    codes = {r["request_id"]: r for r in jobs.encode_preferences(spark, source).collect()}
    grid = {tuple(r) for r in duck(f"SELECT cbsa, {', '.join(R.GRID_CODE_COLUMNS)}, pred FROM predictions", source)
            .itertuples(index=False)}
    columns = dict(zip(R.PREFERENCE_FIELDS, R.GRID_CODE_COLUMNS))
    for row in found.collect():
        if row["changes"] is None:
            assert row["zipcode"] is None and row["changed"] is None
            continue
        key = codes[row["request_id"]].asDict()
        assert len(row["changed"]) == row["changes"] and all(key[columns[c.field]] != c.code for c in row["changed"])
        key |= {columns[c.field]: c.code for c in row["changed"]}
        assert (key["cbsa"], *(key[c] for c in R.GRID_CODE_COLUMNS), row["zipcode"]) in grid


def test_search_steps_are_stored(spark, sf_small):
    """The last plan joins forms with their answers; it does not repeat the search."""
    plan = jobs.relaxed_preferences(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1


def test_far_candidates_are_found_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(A, "ASKED_TILE", 3)
    monkeypatch.setattr(A, "GRID_TILE", 4)
    random.seed(1)

    def keys(n):
        return [(random.randrange(2), [random.randrange(4) for _ in range(11)]) for _ in range(n)]

    asked, grid = keys(20) + [(7, [0] * 11)], [(*k, f"{i:05d}") for i, k in enumerate(keys(30))]
    found = {(r.cbsa, tuple(r.codes)): r.nearest for r in A._nearest_of_all(
        spark.createDataFrame(asked, "cbsa int, codes array<int>"),
        spark.createDataFrame(grid, "cbsa int, codes array<int>, pred string")).collect()}
    expected = {(m, tuple(k)): min((sum(a != b for a, b in zip(k, g)), g, z) for c, g, z in grid if c == m)
                for m, k in asked if m != 7}
    assert {k: tuple(v) for k, v in found.items()} == expected


def test_history_does_not_depend_on_arrival(spark, odd_dir):
    listing = Tables(spark, odd_dir)["listing"]
    rows = listing.collect()
    random.seed(2)
    mixed = rows + random.sample(rows, len(rows) // 3)
    random.shuffle(mixed)
    again = H.listing_history(spark.createDataFrame(mixed, listing.schema)).collect()
    assert sorted(map(str, again)) == sorted(map(str, H.listing_history(listing).collect()))


def test_versions_of_a_home(spark):
    """Made-up scrapes: an unchanged one, a changed one, and a change back."""
    def scrape(day, beds, street="1 Elm St"):
        return (1, "a", datetime.datetime(2022, 1, day), street, "Town", "GA", "101", "HOUSE", 900.0, beds, 1.0, 1990)
    rows = [scrape(9, 2.0), scrape(1, 2.0), scrape(3, 2.0), scrape(5, None, "1 Elm St #2"), scrape(5, None, "1 Elm St #2")]
    listing = spark.createDataFrame(rows, "listing_id long, source string, scraped_at timestamp, streetAddress string, "
                                    "city string, state string, zipcode string, hometype_cd string, sqft double, "
                                    "bedrooms double, bathrooms double, yearbuilt int")
    got = [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.changed)
           for r in H.listing_history(listing).orderBy("version").collect()]
    assert got == [(1, 1, 5, None), (2, 5, 9, "streetAddress,bedrooms"), (3, 9, None, "streetAddress,bedrooms")]


def test_number_labels():
    infinity = float("inf")
    assert H.label_range(" Under 1,000 ") == (-infinity, 1000, False)
    assert H.label_range("Before 1950") == (-infinity, 1950, False)
    assert H.label_range("4+ Bedrooms") == (4, infinity, True)
    assert H.label_range("2010 or later") == (2010, infinity, True)
    assert H.label_range("1,000-1,499") == (1000, 1500, False)
    assert H.label_range("3 bedrooms") == (3, 3, True)
    assert H.label_range("any") is None and H.label_range("") is None
