"""Display tables, charts, stored-grid lookups and contract edge cases on hand-made rows."""

from pyspark.sql import functions as F

from homescope import jobs
from homescope.functions.keys import zip_form
from homescope.plans import census as C
from homescope.plans import places as L
from homescope.plans import prices as P
from homescope.plans import recommend as R
from homescope.schemas import GRID_CODE_COLUMNS, SCHEMAS


def _table(spark, name, *rows):
    """Rows given as dicts; columns left out are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_panel_keeps_rows_that_differ(spark):
    row = {"zipcode": "30303", "cbsa": 1, "years": 2016, "median_age_final": 30.0}
    census = _table(spark, "census_final", row, row, row | {"median_age_final": 31.0})
    assert C.census_panel(census).count() == 2


def test_zip_with_line_break_is_not_five_digits(spark):
    zips = spark.createDataFrame([("02134",), ("02134\n",), ("2134",), (None,)], "z string")
    assert [r[0] for r in zips.select(zip_form("z")).collect()] == ["five", "padded", "short", "null"]


def test_census_charts(spark):
    row = {"zipcode": "30303", "cbsa": 1, "years": 2016}
    charts = C.census_charts(_table(
        spark, "census_final",
        row | {"unemployment_rate_final": 0.046, "mean_household_income_dollars_final": 54321.4,
               "median_age_final": 30.5},
        row | {"zipcode": "30305", "unemployment_rate_final": 0.05125})).collect()
    shown = {(r["zipcode"], r["metric"]): (r["position"], r["value_text"]) for r in charts}
    assert len(charts) == 14
    assert shown["30305", "unemployment_rate_final"] == (1, "5.13%")
    assert shown["30303", "unemployment_rate_final"] == (2, "4.60%")
    assert shown["30303", "mean_household_income_dollars_final"] == (1, "54,321")
    assert shown["30303", "median_age_final"] == (1, "31")
    assert shown["30305", "median_age_final"] == (2, None)


def test_price_position(spark):
    history = spark.createDataFrame(
        [(1, "a", 2000, 10.0), (1, "b", 2000, 30.0), (1, "c", 2000, 30.0), (1, "d", 2000, None),
         (1, "a", 2001, 5.0), (2, "e", 2000, 99.0)], "cbsa int, zipcode string, years int, hpi double")
    focus = spark.createDataFrame([("a",), ("c",), ("d",), ("z",)], "zipcode string")
    rows = sorted(map(tuple, P.recommendation_price_position(history, focus).collect()))
    metro = (3, 10.0, 70 / 3, 30.0)
    key = lambda r: (r[1], r[0], *r[2:])
    assert rows == sorted([key((1, "a", 2000, 10.0, 3, *metro)), key((1, "c", 2000, 30.0, 1, *metro)),
                           key((1, "d", 2000, None, None, *metro)), key((1, "a", 2001, 5.0, 1, 1, 5.0, 5.0, 5.0))])


def test_grid_demand_counts_each_key(spark):
    codes = ", ".join(f"{c} int" for c in GRID_CODE_COLUMNS)
    ones, twos, part = (1,) * 11, (2,) * 11, (1,) * 10 + (None,)
    encoded = spark.createDataFrame([(1, 7, *ones), (2, 7, *ones), (3, 7, *twos), (4, 8, *ones), (5, 7, *part)],
                                    f"request_id long, cbsa int, {codes}")
    grid = R.combine_predictions(spark.createDataFrame(
        [(7, *ones, "30305"), (7, *ones, "30303"), (7, *ones, None), (9, *ones, "1")],
        f"cbsa int, {codes}, pred string"))
    answer = {(7, 1): (2, "30303"), (7, 2): (1, None), (8, 1): (1, None)}
    for cbsa in (None, 7):
        rows = R.grid_demand(encoded, grid, cbsa).collect()
        assert {(r["cbsa"], r["price_dummy"]): (r["requests"], r["zipcode"]) for r in rows} == {
            k: v for k, v in answer.items() if cbsa in (None, k[0])}


def test_stored_grid_has_few_files_and_prunes_to_one_metro(spark, sf_mid):
    grid = jobs.combine_predictions(spark, sf_mid)
    metros = grid.select("cbsa").distinct().count()
    assert len(grid.inputFiles()) <= 2 * metros
    one = grid.where(F.col("cbsa") == grid.first()["cbsa"])
    assert "PartitionFilters: [isnotnull(cbsa" in one._jdf.queryExecution().toString()
    some = grid.first()["cbsa"]
    whole = jobs.grid_demand(spark, sf_mid)
    assert jobs.grid_demand(spark, sf_mid, some).exceptAll(whole.where(F.col("cbsa") == some)).count() == 0


def test_display_tables(spark):
    listing = _table(spark, "listing", {"listing_id": 1, "zipcode": "2134", "streetAddress": "1 A St",
                                        "city": "X", "state": "MA", "hometype_cd": "CONDO", "sqft": 900.4,
                                        "bedrooms": 2.5, "bathrooms": 1.0, "yearbuilt": 1950, "source": "s"})
    home = L.listing_table(L.sample_listings(L.current_listings(listing))).first()
    assert tuple(home) == ("02134", 1, "1 A St", "X", "MA", "CONDO", "900", "2", "1", "1950")
    yelp = _table(spark, "yelp_zc", {"zipcode": "02134", "term": "Food ", "name": "N", "rating": 4.5,
                                     "review_count": 12, "categories": "pizza"})
    place = L.business_table(L.top_businesses(yelp), ("zipcode",)).first()
    assert tuple(place) == ("02134", 1, "food", "N", "4", "12", "pizza")
