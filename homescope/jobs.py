"""Runnable jobs: each reads the tables under one folder and returns a DataFrame.

Every job has the signature ``job(spark, source_dir) -> DataFrame`` and works
on whole tables. Jobs that must also persist a table (a grid partitioned by
metro, a rank table, a scorecard) write it under a fresh folder of the
session's shared folder (``spark.checkpoint.dir``) and return the table as
read back, so downstream work starts from the stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.plans import alternatives as A
from homescope.plans import census as C
from homescope.plans import effects as O
from homescope.plans import entities as N
from homescope.plans import estimates as E
from homescope.plans import homes as H
from homescope.plans import models as M
from homescope.plans import nearby as B
from homescope.plans import pages as G
from homescope.plans import places as L
from homescope.plans import prices as P
from homescope.plans import profiles as Z
from homescope.plans import recommend as R
from homescope.session import fresh_dir
from homescope.sources import curate as Q
from homescope.sources.tables import Tables
from homescope.streaming import listings as SL
from homescope.streaming import requests as SR

# Bound on the files one micro-batch reads, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 1000


def _write_read(spark: SparkSession, df: DataFrame, name: str,
                partition_by: list[str] | None = None,
                sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under a new shared folder and read it back.

    ``sort_by`` orders rows within each task by the table's lookup key, so
    Parquet row-group statistics let a lookup by that key skip most data.
    """
    path = fresh_dir(spark, "tables", name)
    if partition_by:
        # Else every task would write a file to every partition. Large partitions are split.
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = spark.read.parquet(path)
    return out.select(*df.columns)


# -- recommendation ---------------------------------------------------------

def _scored(t: Tables) -> DataFrame:
    return R.score_requests(t["requests"], t["listings_enriched_final"], t["mapping"],
                            t["mapping_metro"], t["predictions"])


def recommend_zip_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every preference form and store the results keyed by request_id."""
    return _write_read(spark, _scored(Tables(spark, source_dir)), "recommend_zip_batch",
                       sort_by=["request_id"])


def validate_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which forms filled in all eleven labels, and which are missing."""
    return R.validate_requests(Tables(spark, source_dir)["requests"])


def resolve_metro(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each request's metro code from its title."""
    t = Tables(spark, source_dir)
    return R.resolve_metro(t["requests"], t["listings_enriched_final"])


def encode_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer grid codes of every complete request whose metro resolves."""
    t = Tables(spark, source_dir)
    return R.encode_preferences(t["requests"], t["listings_enriched_final"], t["mapping"],
                                t["mapping_metro"])


def metro_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The metros users can choose, numbered by code."""
    return R.metro_directory(Tables(spark, source_dir)["listings_enriched_final"])


def option_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels and codes of the nine global preference dictionaries."""
    return R.option_catalog(Tables(spark, source_dir)["mapping"])


def metro_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metro's own price-band and age-band labels and codes."""
    return R.metro_options(Tables(spark, source_dir)["mapping_metro"])


def combine_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the grid as one table partitioned by metro, one ZIP per key."""
    grid = R.combine_predictions(Tables(spark, source_dir)["predictions"])
    return _write_read(spark, grid, "combine_predictions", ["cbsa"],
                       sort_by=["majority_income_dummy", "majority_education_dummy"])


def grid_demand(spark: SparkSession, source_dir: str, cbsa: int | None = None) -> DataFrame:
    """How often each preference combination is asked for, with the stored grid's answer.

    For one metro (``cbsa``), only that metro's part of the stored grid is read.
    """
    t = Tables(spark, source_dir)
    encoded = R.encode_preferences(t["requests"], t["listings_enriched_final"], t["mapping"],
                                   t["mapping_metro"])
    return R.grid_demand(encoded, combine_predictions(spark, source_dir), cbsa)


def zip_image_url(spark: SparkSession, source_dir: str) -> DataFrame:
    """The map image link of each successful recommendation."""
    return R.zip_image_urls(_scored(Tables(spark, source_dir)))


def request_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored requests counted by metro and outcome."""
    return R.request_status_summary(_scored(Tables(spark, source_dir)))


def recommendation_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per metro, ZIPs by how often they were recommended."""
    return R.recommendation_popularity(_scored(Tables(spark, source_dir)))


def relaxed_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """For forms without a recommendation: the fewest preferences to change to get one."""
    t = Tables(spark, source_dir)
    return A.relaxed_preferences(t["requests"], t["listings_enriched_final"], t["mapping"],
                                 t["mapping_metro"], t["predictions"])


def label_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each label of each preference field is chosen, per metro title."""
    return R.label_popularity(Tables(spark, source_dir)["requests"])


def dictionary_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form labels that map to more than one code in their dictionary."""
    t = Tables(spark, source_dir)
    return R.dictionary_conflicts(t["mapping"], t["mapping_metro"])


def metro_title_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metros listed under several titles and titles shared by several metros."""
    return R.metro_title_conflicts(Tables(spark, source_dir)["listings_enriched_final"])


def grid_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per metro: grid size, repeated and conflicting keys, null and orphan predictions."""
    t = Tables(spark, source_dir)
    return R.grid_coverage(t["predictions"], t["census_final_2020"])


# -- census -----------------------------------------------------------------

def _long(t: Tables) -> DataFrame:
    return C.census_long(C.census_panel(t["census_final"]))


def census_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """The census panel as one row per ZIP, year and metric."""
    return _long(Tables(spark, source_dir))


def rank_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average-tie rank of every ZIP within its metro per census metric and year."""
    return C.rank_metrics(_long(Tables(spark, source_dir)))


def _rank_report(t: Tables) -> DataFrame:
    return C.census_rank_report(C.rank_metrics(_long(t)), C.metro_zip_count(t["census_final"]))


def census_rank_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank every ZIP per metro, metric and year; store it partitioned by metro."""
    return _write_read(spark, _rank_report(Tables(spark, source_dir)), "census_rank_report",
                       ["cbsa"], sort_by=["zipcode"])


def metric_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metro's ZIPs in bar-chart order for every census metric and year."""
    return C.metric_leaderboard(_long(Tables(spark, source_dir)))


def metro_zip_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ZIPs each metro has in the census panel."""
    return C.metro_zip_count(Tables(spark, source_dir)["census_final"])


def metro_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The years each metro has census data for."""
    return C.metro_years(Tables(spark, source_dir)["census_final"])


def census_charts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bars, texts and axis range of every yearly census chart."""
    return C.census_charts(Tables(spark, source_dir)["census_final"])


def census_metric_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metro's range of every census metric, with padded chart bounds."""
    return C.census_metric_range(Tables(spark, source_dir)["census_final"])


def census_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ZIP: census years present and missing, null values and repeated rows."""
    return C.census_completeness(Tables(spark, source_dir)["census_final"])


def metro_year_census_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per metro, year and metric: ZIPs reporting, mean, minimum and maximum."""
    return C.metro_year_census_summary(_long(Tables(spark, source_dir)))


def rank_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each ZIP's rank moved between its first and last ranked year."""
    return C.rank_movement(C.rank_metrics(_long(Tables(spark, source_dir))))


def census_snapshot_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2020 census snapshot compared with the panel's 2020 rows."""
    t = Tables(spark, source_dir)
    return C.census_snapshot_consistency(t["census_final_2020"], C.census_panel(t["census_final"]))


def recommendation_rank_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly census ranks of each successful request's recommended ZIP."""
    t = Tables(spark, source_dir)
    return C.recommendation_rank_trend(_scored(t), _rank_report(t))


# -- prices -----------------------------------------------------------------

def _history(t: Tables) -> DataFrame:
    return P.price_history(t["price_census"])


def price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ZIP's yearly house price index and annual change as a fraction."""
    return _history(Tables(spark, source_dir))


def price_trend_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """ZIP-year HPI and change with the metro's chart range; stored by metro."""
    t = Tables(spark, source_dir)
    report = P.price_trend_report(_history(t), P.hpi_range(t["price_census"]))
    return _write_read(spark, report, "price_trend_report", ["cbsa"], sort_by=["zipcode", "years"])


def hpi_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ZIP's house price index as one series ordered by year."""
    return P.hpi_series(_history(Tables(spark, source_dir)))


def hpi_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metro's house price index range, with padded chart bounds."""
    return P.hpi_range(Tables(spark, source_dir)["price_census"])


def zip_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual price changes of every ZIP some request was recommended."""
    t = Tables(spark, source_dir)
    return P.zip_price_change(_history(t), P.focus_zips(_scored(t)))


def recommendation_price_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each recommended ZIP's metro peers' price series, the ZIP flagged."""
    t = Tables(spark, source_dir)
    return P.recommendation_price_context(_history(t), P.focus_zips(_scored(t)))


def recommendation_price_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each recommended ZIP's price index against its metro's range, per year."""
    t = Tables(spark, source_dir)
    return P.recommendation_price_position(P.price_history(t["price_census"]),
                                           P.focus_zips(_scored(t)))


def price_change_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored price changes that disagree with the index values."""
    return P.price_change_consistency(Tables(spark, source_dir)["price_census"])


def zip_price_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ZIP's house price growth, total and per year."""
    return P.zip_price_growth(Tables(spark, source_dir)["price_census"])


def metro_hpi_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metro's mean house price index per year."""
    return P.metro_hpi_by_year(Tables(spark, source_dir)["price_census"])


def price_change_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average-tie rank of each ZIP's annual price change within its metro and year."""
    return P.price_change_rank(_history(Tables(spark, source_dir)))


# -- profiles ---------------------------------------------------------------

def _facts(t: Tables) -> DataFrame:
    enrichment = Z.yelp_zip_enrichment(t["yelp_zc"], t["listing"])
    return Z.area_facts(t["census_final_2020"], enrichment, t["accessibility_enriched"],
                        t["zipcode_level_listing_detail"], t["listings_enriched_final"])


def yelp_zip_enrichment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ZIP: review-weighted business score and businesses per listed home."""
    t = Tables(spark, source_dir)
    return Z.yelp_zip_enrichment(t["yelp_zc"], t["listing"])


def business_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct food and fun businesses, reviews and rated places per ZIP and term."""
    return Z.business_density(Tables(spark, source_dir)["yelp_zc"])


def area_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """ZIPs present in all five profile inputs, with their join fan-out."""
    return _facts(Tables(spark, source_dir)).select("zipcode", "cbsa", "d", "s", "joined")


def zip_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each joinable ZIP's eighteen area measures, rounded as displayed."""
    return Z.zip_profile(_facts(Tables(spark, source_dir)))


def similar_zips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five ZIPs of its metro most like each ZIP on all area measures."""
    return A.similar_zips(Z.zip_profile(_facts(Tables(spark, source_dir))))


def preference_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the ZIPs recommended for each preference option are really like."""
    t = Tables(spark, source_dir)
    return O.preference_effects(R.combine_predictions(t["predictions"]), Z.zip_profile(_facts(t)))


def metro_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metro's eighteen measures, weighted as the five-way join weights them."""
    return Z.metro_profile(_facts(Tables(spark, source_dir)))


def metro_profile_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metro's eighteen measures with every number a weighted mean."""
    return Z.metro_profile_mean(_facts(Tables(spark, source_dir)))


def _scorecard(t: Tables) -> DataFrame:
    facts = _facts(t)
    return Z.zip_scorecard(Z.zip_profile(facts), Z.metro_profile(facts))


def zip_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare every joinable ZIP with its metro; store the table by ZIP and metric."""
    return _write_read(spark, _scorecard(Tables(spark, source_dir)), "zip_scorecard",
                       sort_by=["zipcode", "metric"])


def recommendation_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scored request with its recommended ZIP's scorecard."""
    t = Tables(spark, source_dir)
    return Z.recommendation_scorecard(_scored(t), _scorecard(t))


def school_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per ZIP: school-rated listings, mean ratings and missing ratings."""
    return Z.school_rating_summary(Tables(spark, source_dir)["listings_enriched_final"])


# -- listings and businesses ------------------------------------------------

def _current(t: Tables) -> DataFrame:
    return L.current_listings(t["listing"])


def listing_upsert(spark: SparkSession, source_dir: str,
                   state_dir: str | None = None) -> DataFrame:
    """Merge the listing files that are new and store the current table, one row per listing.

    With the same ``state_dir``, a rerun neither loses nor repeats a file.
    """
    return _write_read(spark, listing_stream_current(spark, source_dir, state_dir),
                       "current_listings", sort_by=["listing_id"])


def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each listing with the time it was valid; stored as the history table."""
    return _write_read(spark, H.listing_history(Tables(spark, source_dir)["listing"]), "listing_history",
                       sort_by=["listing_id", "version"])


def homes_at_submission(spark: SparkSession, source_dir: str) -> DataFrame:
    """Homes on offer in each recommended ZIP at the moment the form was sent."""
    t = Tables(spark, source_dir)
    return H.homes_at_submission(t["requests"], _scored(t), H.listing_history(t["listing"]))


def matching_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten current homes in each recommended ZIP that fit the form's wishes."""
    t = Tables(spark, source_dir)
    return H.matching_homes(t["requests"], _scored(t), t["mapping"], _current(t))


def sample_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten current listings per ZIP; stored as the per-ZIP sample table."""
    sample = L.sample_listings(_current(Tables(spark, source_dir)))
    return _write_read(spark, sample, "sample_listings", sort_by=["zipcode", "position"])


def top_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ZIP's ten best food and fun places; stored as the per-ZIP table."""
    top = L.top_businesses(Tables(spark, source_dir)["yelp_zc"])
    return _write_read(spark, top, "top_businesses", sort_by=["zipcode", "term", "position"])


def housing_tab(spark: SparkSession, source_dir: str) -> DataFrame:
    """The listing sample of each ZIP as the housing tab shows it."""
    return L.listing_table(L.sample_listings(_current(Tables(spark, source_dir))))


def business_tabs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ZIP's top businesses as the food and fun tabs show them."""
    return L.business_table(L.top_businesses(Tables(spark, source_dir)["yelp_zc"]), ("zipcode",))


def business_map_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map points of each ZIP's top businesses, without placeholder coordinates."""
    return L.business_map_points(L.top_businesses(Tables(spark, source_dir)["yelp_zc"]))


def geocode_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates per current listing: the geocoder's best hit, else its ZIP's centroid."""
    t = Tables(spark, source_dir)
    return L.geocode_listings(_current(t), L.zip_centroids(t["yelp_zc"]), t["geocodes"])


def businesses_near_homes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food and fun places within 1 km of every current home."""
    t = Tables(spark, source_dir)
    return B.businesses_near_homes(_current(t), t["geocodes"], t["yelp_zc"])


def misspelt_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates for homes whose address has a typing error, from the address that was meant."""
    t = Tables(spark, source_dir)
    return B.misspelt_addresses(_current(t), t["geocodes"])


def comparable_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated asking price of every current home from comparable homes in its ZIP."""
    t = Tables(spark, source_dir)
    return B.comparable_prices(_current(t), t["zipcode_level_listing_detail"])


def zip_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole page of every recommendable ZIP as one record; stored by ZIP."""
    t = Tables(spark, source_dir)
    facts = _facts(t)
    profiles = Z.zip_profile(facts)
    sample = L.sample_listings(_current(t))
    points = L.geocode_listings(sample, L.zip_centroids(t["yelp_zc"]), t["geocodes"]).select(
        "listing_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    pages = G.zip_pages(t["predictions"], profiles, Z.zip_scorecard(profiles, Z.metro_profile(facts)), _rank_report(t),
                        _history(t), sample.join(points, "listing_id"), L.top_businesses(t["yelp_zc"]))
    return _write_read(spark, pages, "zip_pages", sort_by=["zipcode"])


def zip_listing_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings per ZIP and home type, with median size and mean bedrooms."""
    return L.zip_listing_supply(_current(Tables(spark, source_dir)))


# -- curation and audits ------------------------------------------------------

def zip_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each raw table writes its ZIP codes."""
    t = Tables(spark, source_dir)
    return Q.zip_key_audit({name: t[name] for name, _ in Q.AUDITED_KEYS})


def load_curated_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate all twelve tables into a new shared folder; one summary row per table."""
    return Q.load_curated_tables(spark, source_dir, fresh_dir(spark, "curated"))


# -- estimates and entities ---------------------------------------------------

def approx_distinct_listings_per_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct listings per ZIP (HyperLogLog++, within a few percent)."""
    return E.approx_distinct_listings_per_zip(Tables(spark, source_dir)["listing"])


def approx_metro_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated asking-price quartiles per metro."""
    t = Tables(spark, source_dir)
    return E.approx_metro_price_quantiles(t["zipcode_level_listing_detail"], t["census_final"])


def approx_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most mentioned categories among food and fun businesses."""
    return E.approx_category_counts(Tables(spark, source_dir)["yelp_zc"])


def listing_entity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing ids grouped into properties by shared normalised address."""
    return N.listing_entity_resolution(Tables(spark, source_dir)["listing"])


# -- streams ----------------------------------------------------------------
# A stream called again with the same ``state_dir`` goes on where it stopped; without one, it
# reads its feed from the start into a new folder.

def recommend_zip_stream(spark: SparkSession, source_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """Score the request feed as a stream to its end; return the results table."""
    t = Tables(spark, source_dir)
    root = state_dir or fresh_dir(spark, "streams", "recommend_zip_stream")
    SR.start_recommend_stream(t.stream("requests", FILES_PER_BATCH), t["listings_enriched_final"],
                              t["mapping"], t["mapping_metro"], t["predictions"],
                              root).awaitTermination()
    return SR.recommend_stream_results(spark, root)


def request_volume_windows(spark: SparkSession, source_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """Count submissions per metro and hour from the request feed as a stream."""
    t = Tables(spark, source_dir)
    root = state_dir or fresh_dir(spark, "streams", "request_volume_windows")
    SR.start_request_volume_stream(t.stream("requests", FILES_PER_BATCH), t["listings_enriched_final"],
                                   root).awaitTermination()
    return SR.request_volume_results(spark, root)


def listing_stream_current(spark: SparkSession, source_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """Maintain the current-listings table from the listing feed as a stream."""
    root = state_dir or fresh_dir(spark, "streams", "listing_stream_current")
    SL.start_current_listings_stream(Tables(spark, source_dir).stream("listing", FILES_PER_BATCH),
                                     root).awaitTermination()
    return SL.current_listings_results(spark, root)


def listing_arrivals_daily(spark: SparkSession, source_dir: str,
                           state_dir: str | None = None) -> DataFrame:
    """New listings per day and source from the listing feed as a stream."""
    root = state_dir or fresh_dir(spark, "streams", "listing_arrivals_daily")
    SL.start_listing_arrivals_stream(Tables(spark, source_dir).stream("listing", FILES_PER_BATCH),
                                     root).awaitTermination()
    return SL.listing_arrivals_results(spark, root)


# -- models -----------------------------------------------------------------

def listing_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the price model on all priced rows; predict every listing-detail row."""
    t = Tables(spark, source_dir)
    return M.listing_price_predictions(t["zipcode_level_listing_detail"], t["census_final"])


def prediction_grid_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the grid model and fill the ZIP of every requested key the grid lacks."""
    t = Tables(spark, source_dir)
    encoded = R.encode_preferences(t["requests"], t["listings_enriched_final"], t["mapping"],
                                   t["mapping_metro"])
    model = M.fit_grid_model(t["predictions"])
    missing = M.missing_grid_keys(encoded, t["predictions"])
    return M.fill_grid(model, missing, t["census_final"])


# -- monitoring ---------------------------------------------------------------

def metro_scorecard_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per metro and card, how its ZIPs compare with the metro."""
    return Z.metro_scorecard_summary(_scorecard(Tables(spark, source_dir)))


def request_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, forms submitted and how many pass each scoring stage."""
    t = Tables(spark, source_dir)
    return R.request_funnel_daily(t["requests"], t["listings_enriched_final"], t["mapping"],
                                  t["mapping_metro"], t["predictions"])


def listing_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metro's price-band labels beside equal-count asking-price boundaries."""
    t = Tables(spark, source_dir)
    return E.listing_price_bands(t["zipcode_level_listing_detail"], t["census_final"],
                                 t["mapping_metro"])
