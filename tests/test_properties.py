"""Properties: one-key calls equal the all-keys result filtered, and partitioning does not matter."""

from pyspark.sql import functions as F

from homescope import jobs
from homescope.plans import census as C
from homescope.plans import places as L
from homescope.plans import prices as P
from homescope.plans import profiles as Z
from homescope.plans import recommend as R
from homescope.sources.tables import Tables

HOT_ZIP = "00501"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _facts(t):
    return jobs._facts(t)


def test_single_zip_and_metro_calls_match_filtered_results(spark, sf_mid):
    t = Tables(spark, sf_mid)
    facts = _facts(t)
    some_zip = facts.orderBy("zipcode").first().zipcode
    some_metro = facts.orderBy("cbsa").first().cbsa
    assert _rows(Z.zip_profile(facts, zipcode=some_zip)) == _rows(
        Z.zip_profile(facts).where(F.col("zipcode") == some_zip))
    assert _rows(Z.metro_profile(facts, cbsa=some_metro)) == _rows(
        Z.metro_profile(facts).where(F.col("cbsa") == some_metro))
    assert _rows(Z.metro_profile(facts, attrs="mean")) == _rows(Z.metro_profile_mean(facts))

    ranks = C.rank_metrics(C.census_long(C.census_panel(t["census_final"])))
    counts = C.metro_zip_count(t["census_final"])
    assert _rows(C.census_rank_report(ranks, counts, focus=HOT_ZIP)) == _rows(
        C.census_rank_report(ranks, counts).where(F.col("zipcode") == HOT_ZIP))
    one_metro = C.rank_metrics(C.census_long(C.census_panel(t["census_final"], cbsa=some_metro)))
    assert _rows(one_metro) == _rows(ranks.where(F.col("cbsa") == some_metro))

    prices = t["price_census"]
    assert _rows(P.price_history(prices, cbsa=some_metro)) == _rows(
        P.price_history(prices).where(F.col("cbsa") == some_metro))
    flagged = P.flag_focus(P.price_history(prices), HOT_ZIP)
    assert flagged.where("is_focus").select("zipcode").distinct().collect()[0][0] == HOT_ZIP
    assert flagged.select("cbsa").distinct().count() == 1

    mm = t["mapping_metro"]
    assert _rows(R.metro_options(mm, cbsa=some_metro)) == _rows(
        R.metro_options(mm).where(F.col("cbsa") == some_metro))


def test_hot_zip_listing_sample_and_businesses(spark, sf_mid):
    t = Tables(spark, sf_mid)
    current = L.current_listings(t["listing"])
    one = L.sample_listings(current, zipcode=HOT_ZIP)
    assert _rows(one) == _rows(L.sample_listings(current).where(F.col("zipcode") == HOT_ZIP))
    assert one.count() == 10
    top = L.top_businesses(t["yelp_zc"], zipcode=HOT_ZIP)
    assert _rows(top) == _rows(L.top_businesses(t["yelp_zc"]).where(F.col("zipcode") == HOT_ZIP))
    food_only = L.top_businesses(t["yelp_zc"], terms=("food",))
    assert {r.term for r in food_only.select("term").distinct().collect()} == {"food"}


def test_display_tables(spark):
    # A made-up listing and business.
    sample = spark.createDataFrame(
        [("00101", 1, 7, "1 Main St", "Town", "GA", "CONDO", 1234.5, 4.5, 2.0, 1999)],
        "zipcode string, position int, listing_id long, streetAddress string, city string, "
        "state string, hometype_cd string, sqft double, bedrooms double, bathrooms double, "
        "yearbuilt int")
    row = L.listing_table(sample).first().asDict()
    assert row["Sqft"] == "1234" and row["Bedroom"] == "4" and row["Year Built"] == "1999"
    top = spark.createDataFrame(
        [("00101", "food", 1, "Cafe", 4.5, 120, "Coffee", 33.7, -84.3)],
        "zipcode string, term string, position int, name string, rating double, "
        "review_count long, categories string, latitude double, longitude double")
    biz = L.business_table(top)
    assert "zipcode" not in biz.columns and "latitude" not in biz.columns
    assert biz.first()["Rating"] == "4"


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outs = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        outs.append((_rows(R.score_requests(t["requests"], t["listings_enriched_final"],
                                            t["mapping"], t["mapping_metro"], t["predictions"])),
                     _rows(C.rank_metrics(C.census_long(C.census_panel(t["census_final"])))),
                     _rows(Z.metro_profile(_facts(t)))))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert outs[0] == outs[1]


def test_every_request_yields_exactly_one_row(spark, odd_dir):
    t = Tables(spark, odd_dir)
    scored = R.score_requests(t["requests"], t["listings_enriched_final"], t["mapping"],
                              t["mapping_metro"], t["predictions"])
    assert scored.count() == t["requests"].select("request_id").distinct().count()
    assert scored.groupBy("request_id").count().where("count > 1").count() == 0
    assert {r.status for r in scored.select("status").distinct().collect()} <= set(R.STATUSES)


def test_funnel_stages_only_narrow(spark, odd_dir):
    t = Tables(spark, odd_dir)
    funnel = R.request_funnel_daily(t["requests"], t["listings_enriched_final"], t["mapping"],
                                    t["mapping_metro"], t["predictions"]).collect()
    for r in funnel:
        assert r.submitted >= r.complete >= r.resolved >= r.coded >= r.matched >= 0
    assert sum(r.submitted for r in funnel) == t["requests"].select("request_id").distinct().count()


def test_label_counts_cover_every_form_once_per_field(spark, odd_dir):
    t = Tables(spark, odd_dir)
    totals = (R.label_popularity(t["requests"]).groupBy("field")
              .agg(F.sum("requests").alias("n")).collect())
    forms = t["requests"].select("request_id").distinct().count()
    assert len(totals) == 11 and all(r.n == forms for r in totals)


def test_price_change_ranks_sum_per_metro_year(spark, sf_mid):
    ranks = P.price_change_rank(P.price_history(Tables(spark, sf_mid)["price_census"]))
    bad = (ranks.where("rank IS NOT NULL").groupBy("cbsa", "years")
           .agg(F.sum("rank").alias("s"), F.count(F.lit(1)).alias("n"), F.max("zips").alias("z"))
           .where((F.col("s") != F.col("n") * (F.col("n") + 1) / 2) | (F.col("z") != F.col("n"))))
    assert bad.count() == 0
