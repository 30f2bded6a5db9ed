"""Census panel: reshaping, ranking and auditing the ZIP x year metrics.

The panel has one row per ZIP and year with seven metrics. Rankings are
computed for every metro, metric and year at once; filtering the result to
one ZIP gives the dashboard's captions for that ZIP.

Rank windows are partitioned by (metro, metric, year). A partition holds at
most one row per ZIP code of the metro, so even the largest metro's window
is bounded by the five-digit ZIP space (100,000 codes), and the window
operator streams sorted rows, buffering only one tie group at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.constants import (
    CENSUS_LOWER_PAD, CENSUS_METRIC_COLUMNS, CENSUS_METRICS, CENSUS_UPPER_PAD,
    CENSUS_YEARS, RATE_METRICS, SNAPSHOT_METRICS,
)
from homescope.functions.numeric import as_decimal, nan_to_null, truncate, to_percent
from homescope.functions.text import rank_caption
from homescope.operators.ranking import average_rank, positions

KEYS = ["cbsa", "zipcode", "years"]


def census_panel(census: DataFrame, cbsa: int | None = None) -> DataFrame:
    """Distinct panel rows, optionally of one metro.

    Rows are hash-partitioned by (cbsa, years) once; that partitioning
    serves the de-duplication, the (cbsa, metric, years) rank and position
    windows and the per-metro-year summaries, so each needs no further
    shuffle. The metro filter is pushed into the Parquet scan.
    """
    if cbsa is not None:
        census = census.where(F.col("cbsa") == F.lit(cbsa))
    return census.repartition("cbsa", "years").distinct()


def census_long(panel: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """One row per ZIP, year and metric: (cbsa, zipcode, years, metric, value).

    Built with ``inline`` over an array of structs, a generator that keeps
    the panel's partitioning (an ``unpivot`` would not).
    """
    chosen = metrics or CENSUS_METRIC_COLUMNS
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in chosen])
    return panel.select(*KEYS, F.inline(pairs))


def rank_metrics(long: DataFrame) -> DataFrame:
    """Average-tie rank within (cbsa, metric, years), largest value first."""
    clean = long.withColumn("value", nan_to_null("value"))
    return average_rank(clean, ["cbsa", "metric", "years"], "value")


def metro_zip_count(census: DataFrame) -> DataFrame:
    """Distinct ZIPs each metro has over all years."""
    return census.groupBy("cbsa").agg(F.count_distinct("zipcode").alias("zips"))


def metro_years(census: DataFrame) -> DataFrame:
    """The years each metro has data for, with the number of ZIPs reporting."""
    return census.groupBy("cbsa", "years").agg(F.count_distinct("zipcode").alias("zips"))


def _labels(df: DataFrame) -> DataFrame:
    """A metric -> label lookup as a column expression (no join)."""
    expr = F.create_map(*[x for m, label in CENSUS_METRICS for x in (F.lit(m), F.lit(label))])
    return df.withColumn("label", expr[F.col("metric")])


def census_rank_report(ranks: DataFrame, zip_counts: DataFrame,
                       focus: str | None = None) -> DataFrame:
    """Ranks with the 'rank R out of N' caption of the dashboard.

    N counts the metro's ZIPs over all years (so it can exceed the ZIPs
    ranked in one year); it comes from a per-metro aggregate joined on cbsa.
    ``focus`` keeps one ZIP's rows (ranks are still computed over its metro).
    """
    if focus is not None:
        ranks = ranks.where(F.col("zipcode") == F.lit(focus))
    out = _labels(ranks).withColumn("rank", truncate("rank"))
    out = out.join(zip_counts.select("cbsa", F.col("zips").alias("out_of")), "cbsa", "left")
    caption = rank_caption("label", "zipcode", "rank", "out_of", "years")
    return out.select("cbsa", "zipcode", "years", "metric", "label", "value", "rank",
                      "out_of", F.when(F.col("rank").isNotNull(), caption).alias("caption"))


def metric_leaderboard(long: DataFrame) -> DataFrame:
    """Bar-chart order: value descending (nulls last), then zipcode."""
    clean = long.withColumn("value", nan_to_null("value"))
    return positions(clean, ["cbsa", "metric", "years"],
                     [F.col("value").desc_nulls_last(), F.col("zipcode").asc()])


def census_charts(census: DataFrame) -> DataFrame:
    """The bar charts of each metro, metric and year: bars in order, texts on them, axis range.

    Rates are written as percentages with two decimals, the others as whole
    numbers in groups of three digits.
    """
    bars = metric_leaderboard(census_long(census_panel(census)))
    ranges = census_metric_range(census).select("cbsa", "metric", "lower", "upper")
    is_rate = F.col("metric").isin(RATE_METRICS)
    percent = F.format_number(F.round(as_decimal(to_percent("value")), 2), 2)
    whole = F.format_number(F.round(as_decimal("value"), 0), 0)
    labels = F.create_map(*(F.lit(x) for pair in CENSUS_METRICS for x in pair))
    return bars.join(ranges, ["cbsa", "metric"], "left").select(
        "cbsa", "zipcode", "years", "metric", labels[F.col("metric")].alias("label"), "position",
        "value", F.when(is_rate, F.concat(percent, F.lit("%"))).otherwise(whole).alias("value_text"),
        "lower", "upper")


def census_metric_range(census: DataFrame) -> DataFrame:
    """Each metro's min and max of every metric, with padded chart bounds.

    Aggregates the wide table first (map-side partial min/max), then turns
    the per-metro result into rows, so only one row per metro is shuffled
    from each task.
    """
    aggs = []
    for m in CENSUS_METRIC_COLUMNS:
        v = nan_to_null(F.col(m).cast("double"))
        aggs += [F.min(v).alias(f"{m}__min"), F.max(v).alias(f"{m}__max")]
    wide = census.groupBy("cbsa").agg(*aggs)
    pairs = ", ".join(f"'{m}', {m}__min, {m}__max" for m in CENSUS_METRIC_COLUMNS)
    long = wide.selectExpr(
        "cbsa", f"stack({len(CENSUS_METRIC_COLUMNS)}, {pairs}) AS (metric, min_value, max_value)")
    return (long.where(F.col("min_value").isNotNull())
            .withColumn("lower", F.col("min_value") * F.lit(CENSUS_LOWER_PAD))
            .withColumn("upper", F.col("max_value") * F.lit(CENSUS_UPPER_PAD)))


def census_completeness(census: DataFrame) -> DataFrame:
    """Per ZIP: years present and missing, null metric values, repeated rows.

    One shuffle: rows are hash-partitioned by (cbsa, zipcode), which also
    clusters identical rows, so both the duplicate count and the per-ZIP
    aggregate run without a second exchange.
    """
    cols = census.columns
    nulls = sum(F.col(m).isNull().cast("long") for m in CENSUS_METRIC_COLUMNS)
    distinct_rows = (census.repartition("cbsa", "zipcode")
                     .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
                     .withColumn("_nulls", nulls))
    per_zip = distinct_rows.groupBy("cbsa", "zipcode").agg(
        F.count_distinct("years").alias("years_present"),
        F.collect_set("years").alias("_years"),
        F.sum("_nulls").alias("null_values"),
        F.sum(F.col("_copies") - 1).alias("repeated_rows"))
    expected = F.array(*[F.lit(y) for y in CENSUS_YEARS])
    return per_zip.select(
        "cbsa", "zipcode", "years_present",
        F.filter(expected, lambda y: ~F.array_contains(F.col("_years"), y)).alias("missing_years"),
        "null_values", "repeated_rows")


def metro_year_census_summary(long: DataFrame) -> DataFrame:
    """Per metro, year and metric: ZIPs reporting, mean, min and max."""
    v = nan_to_null("value")
    return long.groupBy("cbsa", "years", "metric").agg(
        F.count(v).alias("zips"), F.avg(v).alias("mean_value"),
        F.min(v).alias("min_value"), F.max(v).alias("max_value"))


def rank_movement(ranks: DataFrame) -> DataFrame:
    """How each ZIP's rank moved between its first and last ranked year."""
    ranked = ranks.where(F.col("rank").isNotNull())
    out = ranked.groupBy("cbsa", "zipcode", "metric").agg(
        F.min("years").alias("first_year"), F.max("years").alias("last_year"),
        F.min_by("rank", "years").alias("first_rank"),
        F.max_by("rank", "years").alias("last_rank"))
    return out.withColumn("change", F.col("first_rank") - F.col("last_rank"))


def recommendation_rank_trend(scored: DataFrame, report: DataFrame) -> DataFrame:
    """The yearly census ranks of each successful request's recommended ZIP.

    A join on ZIP: a ZIP recommended to a large share of requests is a hot
    key, which adaptive execution splits across tasks (skew join).
    """
    ok = scored.where(F.col("status") == "ok").select("request_id", "zipcode")
    rows = report.select("zipcode", "years", "metric", "rank", "out_of", "caption")
    return ok.join(rows, "zipcode").select(
        "request_id", "zipcode", "years", "metric", "rank", "out_of", "caption")


def census_snapshot_consistency(census_2020: DataFrame, panel: DataFrame) -> DataFrame:
    """The 2020 snapshot against the panel's 2020 year, column by column."""
    p2020 = panel.where(F.col("years") == 2020).select(
        F.col("zipcode").alias("_pz"), *[F.col(m).alias(f"_p_{m}") for m in SNAPSHOT_METRICS])
    joined = census_2020.join(p2020, census_2020["zipcode"] == p2020["_pz"], "left")
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("snapshot"),
                               F.col(f"_p_{m}").alias("panel")) for m in SNAPSHOT_METRICS])
    long = joined.select("zipcode", F.inline(pairs))
    s, p = F.col("snapshot"), F.col("panel")
    differs = (s.isNull() != p.isNull()) | (s.isNotNull() & p.isNotNull() & (s != p))
    return long.withColumn("differs", differs)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the tests compare the operators above with it.

_PANEL = "(SELECT DISTINCT * FROM census_final)"
_LONG = "\nUNION ALL\n".join(
    f"SELECT cbsa, zipcode, years, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM {_PANEL}"
    for m in CENSUS_METRIC_COLUMNS)

CENSUS_LONG_SQL = _LONG

RANK_METRICS_SQL = f"""
SELECT cbsa, zipcode, years, metric, value,
       CASE WHEN value IS NOT NULL THEN
         CAST(rank() OVER w AS DOUBLE)
         + (count(*) OVER (PARTITION BY cbsa, metric, years, value) - 1) / 2.0 END AS rank
FROM ({_LONG})
WINDOW w AS (PARTITION BY cbsa, metric, years ORDER BY value DESC NULLS LAST)
"""

_LABEL_CASE = "CASE metric " + " ".join(
    f"WHEN '{m}' THEN '{label}'" for m, label in CENSUS_METRICS) + " END"

CENSUS_RANK_REPORT_SQL = f"""
WITH r AS ({RANK_METRICS_SQL}),
     n AS (SELECT cbsa, count(DISTINCT zipcode) AS out_of FROM census_final GROUP BY cbsa)
SELECT r.cbsa, zipcode, years, metric, {_LABEL_CASE} AS label, value,
       CAST(trunc(rank) AS INT) AS rank, n.out_of,
       {_LABEL_CASE} || ' Ranking: your Zip code ' || zipcode || ' ranks '
         || CAST(CAST(trunc(rank) AS INT) AS VARCHAR) || ' out of ' || CAST(n.out_of AS VARCHAR)
         || ' Zip code in ' || CAST(years AS VARCHAR) AS caption
FROM r LEFT JOIN n ON r.cbsa = n.cbsa
"""

METRIC_LEADERBOARD_SQL = f"""
SELECT cbsa, zipcode, years, metric, value,
       CAST(row_number() OVER (PARTITION BY cbsa, metric, years
                               ORDER BY value DESC NULLS LAST, zipcode) AS INT) AS position
FROM ({_LONG})
"""

METRO_ZIP_COUNT_SQL = "SELECT cbsa, count(DISTINCT zipcode) AS zips FROM census_final GROUP BY cbsa"

METRO_YEARS_SQL = """
SELECT cbsa, years, count(DISTINCT zipcode) AS zips FROM census_final GROUP BY cbsa, years
"""

CENSUS_METRIC_RANGE_SQL = f"""
SELECT cbsa, metric, min(value) AS min_value, max(value) AS max_value,
       min(value) * {CENSUS_LOWER_PAD} AS lower, max(value) * {CENSUS_UPPER_PAD} AS upper
FROM ({_LONG}) WHERE value IS NOT NULL GROUP BY cbsa, metric
"""

_NULLS = " + ".join(f"CAST({m} IS NULL AS BIGINT)" for m in CENSUS_METRIC_COLUMNS)

CENSUS_COMPLETENESS_SQL = f"""
WITH d AS (SELECT *, count(*) AS copies FROM census_final GROUP BY ALL),
     z AS (SELECT cbsa, zipcode, count(DISTINCT years) AS years_present, list(years) AS ys,
                  sum({_NULLS}) AS null_values, sum(copies - 1) AS repeated_rows
           FROM d GROUP BY cbsa, zipcode)
SELECT cbsa, zipcode, years_present,
       list_filter([2016, 2017, 2018, 2019, 2020], lambda y: NOT list_contains(ys, y))
         AS missing_years,
       null_values, repeated_rows
FROM z
"""

METRO_YEAR_CENSUS_SUMMARY_SQL = f"""
SELECT cbsa, years, metric, count(value) AS zips, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM ({_LONG}) GROUP BY cbsa, years, metric
"""

RANK_MOVEMENT_SQL = f"""
SELECT cbsa, zipcode, metric, min(years) AS first_year, max(years) AS last_year,
       arg_min(rank, years) AS first_rank, arg_max(rank, years) AS last_rank,
       arg_min(rank, years) - arg_max(rank, years) AS change
FROM ({RANK_METRICS_SQL}) WHERE rank IS NOT NULL GROUP BY cbsa, zipcode, metric
"""

CENSUS_SNAPSHOT_CONSISTENCY_SQL = "\nUNION ALL\n".join(
    f"""SELECT s.zipcode, '{m}' AS metric, s.{m} AS snapshot, p.{m} AS panel,
       (s.{m} IS NULL) <> (p.{m} IS NULL) OR coalesce(s.{m} <> p.{m}, false) AS differs
FROM census_final_2020 s LEFT JOIN (SELECT DISTINCT * FROM census_final WHERE years = 2020) p
  ON s.zipcode = p.zipcode""" for m in SNAPSHOT_METRICS)


def recommendation_rank_trend_sql(scored_sql: str) -> str:
    return f"""
SELECT s.request_id, r.zipcode, r.years, r.metric, r.rank, r.out_of, r.caption
FROM ({scored_sql}) s JOIN ({CENSUS_RANK_REPORT_SQL}) r ON s.zipcode = r.zipcode
WHERE s.status = 'ok'
"""
