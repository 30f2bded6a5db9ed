"""Hand-sized cases for the profile arithmetic and whole-table rank properties."""

from pyspark.sql import functions as F

from homescope.plans import census as C
from homescope.plans import profiles as Z
from homescope.sources.tables import Tables

C2020 = ("zipcode string, cbsa int, percent_family_households_final double, "
         "median_age_final double, majority_industry_final string, unemployment_rate_final double, "
         "mean_travel_time_to_work_minutes_final double, mean_household_income_dollars_final double")
DETAIL = ("zipcode string, bedrooms_final double, bathrooms_final double, year_built_final int, "
          "SqFt_final double, price double")
SCHOOLS = ("zipcode string, cbsa int, cbsatitle string, elemntary_rating_final double, "
           "middle_rating_final double, high_rating_final double")


def _facts(spark, ages=(30.0, 44.0, 50.0), unemp=(0.046, 0.034, 0.034)):
    # Made-up metro 100 with three ZIPs; 00203 has no school rows, so it never joins.
    census = spark.createDataFrame(
        [("00201", 100, 0.5, ages[0], "Retail", unemp[0], 20.0, 50000.0),
         ("00202", 100, 0.6, ages[1], "Retail", unemp[1], 30.0, 70000.0),
         ("00203", 100, 0.7, ages[2], "Finance", unemp[2], 40.0, 90000.0)], C2020)
    enrich = spark.createDataFrame([("00201", 4.0, 0.5), ("00202", 3.0, 0.25), ("00203", 5.0, 1.0)],
                                   "zipcode string, average_score double, term_ratio double")
    access = spark.createDataFrame([("00201", 10.0, 5.0), ("00202", 12.0, 7.0), ("00203", 8.0, 9.0)],
                                   "zipcode string, nat_walk_ind double, traffic_dens_ind double")
    detail = spark.createDataFrame(
        [("00201", 3.0, 2.0, 1990, 1500.0, 100.0), ("00201", 3.0, 2.0, 1990, 1500.0, 200.0),
         ("00202", 4.0, 3.0, 2000, 2000.0, 600.0), ("00203", 2.0, 1.0, 1980, 900.0, 900.0)], DETAIL)
    schools = spark.createDataFrame(
        [("00201", 100, "Metro", 2.0, None, 5.0), ("00201", 100, "Metro", 4.0, None, 5.0),
         ("00201", 100, "Metro", 6.0, None, 5.0), ("00202", 100, "Metro", 10.0, None, 5.0)], SCHOOLS)
    return Z.area_facts(census, enrich, access, detail, schools)


def test_fan_out_weights_and_representative_values(spark):
    facts = _facts(spark)
    assert {r.zipcode: (r.d, r.s, r.joined) for r in facts.collect()} == {
        "00201": (2, 3, 6), "00202": (1, 1, 1)}
    zips = {r.zipcode: r for r in Z.zip_profile(facts).collect()}
    assert zips["00201"].avg_price == 150.0 and zips["00201"].el == 4.0
    assert zips["00202"].avg_price == 600.0 and zips["00202"].el == 10.0
    metro = Z.metro_profile(facts).first()
    assert metro.avg_price == 214.29 and metro.el == 4.86
    assert metro.val_age == 30.0 and metro.md is None
    mean = Z.metro_profile_mean(facts).first()
    assert mean.val_age == 32.0 and mean.val_ind == "Retail"


def test_scorecard_deltas(spark):
    facts = _facts(spark, ages=(30.0, 44.0, 50.0))
    card = {(r.zipcode, r.metric): r for r in
            Z.zip_scorecard(Z.zip_profile(facts), Z.metro_profile(facts)).collect()}
    assert card[("00201", "avg_price")].delta == -64.29
    # Unemployment is rounded as a fraction, then shown in percent: 0.046 -> 5.0, 0.034 -> 3.0.
    c = card[("00202", "pct_unemp")]
    assert (c.value, c.metro_value, c.delta, c.polarity) == (3.0, 5.0, -2.0, "lower")
    assert card[("00201", "md")].delta is None
    assert card[("00202", "val_age")].delta == 14.0


def test_age_delta_truncates_toward_zero(spark):
    # The metro takes 00201's age (31.7); 00202 at 30.0 is 1.7 younger, shown as -1.
    facts = _facts(spark, ages=(31.7, 30.0, 50.0))
    card = {(r.zipcode, r.metric): r.delta for r in
            Z.zip_scorecard(Z.zip_profile(facts), Z.metro_profile(facts)).collect()}
    assert card[("00202", "val_age")] == -1.0


def test_rank_sums_and_pandas_average_rank(spark, sf_mid):
    ranks = C.rank_metrics(C.census_long(C.census_panel(Tables(spark, sf_mid)["census_final"])))
    sums = (ranks.where("rank IS NOT NULL").groupBy("cbsa", "metric", "years")
            .agg(F.sum("rank").alias("s"), F.count(F.lit(1)).alias("n"))
            .where(F.col("s") != F.col("n") * (F.col("n") + 1) / 2))
    assert sums.count() == 0
    pdf = ranks.toPandas()
    want = pdf.groupby(["cbsa", "metric", "years"])["value"].rank(ascending=False, method="average")
    got = pdf["rank"]
    both_null = want.isna() & got.isna()
    assert ((want - got).abs().fillna(0) < 1e-9).all() and (want.isna() == got.isna()).all()
    assert both_null.sum() == pdf["value"].isna().sum()
