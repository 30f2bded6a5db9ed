"""Preference forms to recommended ZIP codes.

A request names a metro by title and picks eleven labels. Scoring a request
validates the labels, resolves the metro, encodes the labels to the grid's
integer codes and looks the codes up in the precomputed prediction grid:

    requests -> validate -> resolve metro -> encode -> grid lookup -> status

The whole table of requests is scored in one lazy plan. Dictionaries are
tiny and joined by broadcast; the grid grows with the data and is joined by
key with a shuffle (adaptive execution broadcasts it when it is small).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homescope.constants import (
    FORM_TYPES, GLOBAL_PREFERENCES, IMAGE_PREFIX, METRO_KINDS, METRO_PREFERENCES,
    PREFERENCE_FIELDS,
)
from homescope.functions.text import image_url
from homescope.schemas import GRID_CODE_COLUMNS

STATUSES = ["incomplete", "unknown_metro", "unknown_label", "no_match", "ok"]


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: redelivered rows are exact copies.

    Because copies are identical, a plain ``distinct`` (a hash aggregate on
    the row) de-duplicates them.
    """
    return requests.distinct()


def _missing(field: str) -> Column:
    c = F.col(field)
    return c.isNull() | (c == F.lit(""))


def with_validation(requests: DataFrame) -> DataFrame:
    """Add ``complete`` and ``missing`` (missing field names joined by ',')."""
    any_missing = reduce(lambda a, b: a | b, [_missing(f) for f in PREFERENCE_FIELDS])
    missing = F.concat_ws(",", *[F.when(_missing(f), F.lit(f)) for f in PREFERENCE_FIELDS])
    return (requests.withColumn("complete", ~any_missing)
            .withColumn("missing", F.when(any_missing, missing)))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Which forms filled in all eleven labels, and which labels are missing."""
    return with_validation(unique_requests(requests)).select("request_id", "complete", "missing")


def metro_directory(schools: DataFrame) -> DataFrame:
    """Distinct (cbsa, cbsatitle) pairs of the school-rated listings, numbered by code.

    The pair set is bounded by the number of metro titles, so the global
    numbering window runs on a handful of rows after a partial aggregation.
    """
    pairs = schools.select("cbsa", "cbsatitle").distinct()
    w = Window.orderBy(F.col("cbsa").asc_nulls_last(), F.col("cbsatitle").asc_nulls_last())
    return pairs.withColumn("position", F.row_number().over(w))


def metro_lookup(schools: DataFrame) -> DataFrame:
    """Title -> metro code, the smallest code when a title names several."""
    return (schools.where(F.col("cbsatitle").isNotNull() & (F.col("cbsatitle") != ""))
            .groupBy(F.col("cbsatitle").alias("_title"))
            .agg(F.min("cbsa").alias("_cbsa")))


def with_metro(requests: DataFrame, schools: DataFrame) -> DataFrame:
    """Add ``cbsa`` resolved from the request's exact title (null if unknown)."""
    lookup = metro_lookup(schools)
    joined = requests.join(lookup, requests["cbsatitle"] == lookup["_title"], "left")
    return joined.withColumn("cbsa", F.col("_cbsa")).drop("_title", "_cbsa")


def resolve_metro(requests: DataFrame, schools: DataFrame) -> DataFrame:
    """Each request's metro code from its title."""
    return with_metro(unique_requests(requests), schools).select("request_id", "cbsatitle", "cbsa")


def option_catalog(mapping: DataFrame, types: list[str] | None = None) -> DataFrame:
    """The labels and codes of the nine global preference dictionaries."""
    return (mapping.where(F.col("type").isin(types or FORM_TYPES))
            .select("type", "dummy", "bucket").distinct())


def metro_options(mapping_metro: DataFrame, cbsa: int | None = None) -> DataFrame:
    """Each metro's (or one metro's) own price-band and age-band labels with their codes."""
    if cbsa is not None:
        mapping_metro = mapping_metro.where(F.col("cbsa") == F.lit(cbsa))
    return (mapping_metro.where(F.col("kind").isin(METRO_KINDS))
            .select("kind", "cbsa", "dummy", "bucket").distinct())


def global_dictionary(mapping: DataFrame) -> DataFrame:
    """One row per label: its smallest code in each of the nine form dictionaries."""
    return mapping.groupBy("bucket").pivot("type", FORM_TYPES).agg(F.min("dummy"))


def metro_dictionary(mapping_metro: DataFrame) -> DataFrame:
    """One row per (metro, label): its smallest price-band and age-band codes."""
    return mapping_metro.groupBy("cbsa", "bucket").pivot("kind", METRO_KINDS).agg(F.min("dummy"))


def with_codes(requests: DataFrame, mapping: DataFrame, mapping_metro: DataFrame) -> DataFrame:
    """Add the eleven grid code columns (null when a label is not in its dictionary).

    Labels match exactly. Each dictionary is pivoted to one row per label
    and every lookup joins that same relation, so the planner broadcasts
    each dictionary once (measured size: the form's option lists) and all
    eleven lookups run as broadcast hash joins in one pipelined stage, with
    no shuffle of the requests.
    """
    glob = global_dictionary(mapping)
    out = requests
    for field, dtype, grid_col in GLOBAL_PREFERENCES:
        a = f"g_{field}"
        cols = [F.col(f"r.`{c}`") for c in out.columns]
        out = (out.alias("r").join(glob.alias(a), F.col(f"r.{field}") == F.col(f"{a}.bucket"),
                                   "left")
               .select(*cols, F.col(f"{a}.{dtype}").alias(grid_col)))
    metro = metro_dictionary(mapping_metro)
    for field, kind, grid_col in METRO_PREFERENCES:
        a = f"m_{field}"
        cols = [F.col(f"r.`{c}`") for c in out.columns]
        cond = (F.col("r.cbsa") == F.col(f"{a}.cbsa")) & (F.col(f"r.{field}") == F.col(f"{a}.bucket"))
        out = (out.alias("r").join(metro.alias(a), cond, "left")
               .select(*cols, F.col(f"{a}.{kind}").alias(grid_col)))
    return out


def encode_preferences(requests: DataFrame, schools: DataFrame, mapping: DataFrame,
                       mapping_metro: DataFrame) -> DataFrame:
    """Integer grid codes of each complete request whose metro resolves."""
    r = with_metro(with_validation(unique_requests(requests)), schools)
    r = r.where(F.col("complete") & F.col("cbsa").isNotNull())
    return with_codes(r, mapping, mapping_metro).select("request_id", "cbsa", *GRID_CODE_COLUMNS)


def grid_lookup(predictions: DataFrame) -> DataFrame:
    """Grid key -> the smallest non-null predicted ZIP (``pred``)."""
    return (predictions.where(F.col("pred").isNotNull())
            .groupBy("cbsa", *GRID_CODE_COLUMNS).agg(F.min("pred").alias("pred")))


def combine_predictions(predictions: DataFrame) -> DataFrame:
    """One row per grid key with one recommended ZIP and the key's row count."""
    return (predictions.groupBy("cbsa", *GRID_CODE_COLUMNS)
            .agg(F.min("pred").alias("pred"), F.count(F.lit(1)).alias("rows")))


def grid_demand(encoded: DataFrame, grid: DataFrame, cbsa: int | None = None) -> DataFrame:
    """Requests per fully coded (cbsa, codes) key, and the ZIP that ``grid`` stores for it.

    ``grid`` is the output of ``combine_predictions``. A metro filter reaches
    its scan, so a grid stored by metro is read for that metro alone.
    """
    if cbsa is not None:
        encoded, grid = encoded.where(F.col("cbsa") == cbsa), grid.where(F.col("cbsa") == cbsa)
    key = ["cbsa", *GRID_CODE_COLUMNS]
    asked = (encoded.dropna(subset=GRID_CODE_COLUMNS).groupBy(*key)
             .agg(F.count("*").alias("requests")))
    return asked.join(grid.select(*key, F.col("pred").alias("zipcode")), key, "left")


def _scored_detail(requests: DataFrame, schools: DataFrame, mapping: DataFrame,
                   mapping_metro: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every request with its validation, metro, codes, grid match and final status."""
    r = with_metro(with_validation(requests), schools)
    r = with_codes(r, mapping, mapping_metro)
    all_codes = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in GRID_CODE_COLUMNS])
    status = (F.when(~F.col("complete"), F.lit("incomplete"))
              .when(F.col("cbsa").isNull(), F.lit("unknown_metro"))
              .when(~all_codes, F.lit("unknown_label")))
    r = r.withColumn("_early", status)
    joined = r.join(grid_lookup(predictions), ["cbsa", *GRID_CODE_COLUMNS], "left")
    final = F.coalesce(F.col("_early"),
                       F.when(F.col("pred").isNull(), F.lit("no_match")).otherwise(F.lit("ok")))
    return joined.withColumn("status", final)


def score_requests(requests: DataFrame, schools: DataFrame, mapping: DataFrame,
                   mapping_metro: DataFrame, predictions: DataFrame) -> DataFrame:
    """Recommend a ZIP for every request: (request_id, cbsa, status, zipcode)."""
    return score_rows(unique_requests(requests), schools, mapping, mapping_metro, predictions)


def score_rows(requests: DataFrame, schools: DataFrame, mapping: DataFrame,
               mapping_metro: DataFrame, predictions: DataFrame) -> DataFrame:
    """``score_requests`` for each row by itself, repeats included, so also for a stream.

    Status is the first of incomplete, unknown_metro, unknown_label,
    no_match and ok that applies. A request that cannot match has a null in
    its grid key, so the single left join leaves it unmatched. When the grid
    is too large to broadcast, those null keys share one shuffle partition;
    adaptive execution's skew-join handling splits such an oversized
    partition across tasks.
    """
    scored = _scored_detail(requests, schools, mapping, mapping_metro, predictions)
    return scored.select(
        "request_id", F.when(F.col("complete"), F.col("cbsa")).alias("cbsa"),
        "status", F.when(F.col("status") == "ok", F.col("pred")).alias("zipcode"))


def request_funnel_daily(requests: DataFrame, schools: DataFrame, mapping: DataFrame,
                         mapping_metro: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per UTC day of submission: forms submitted, complete, resolved, coded and matched.

    Each stage counts the forms that passed it: complete (all eleven labels),
    resolved (and a known metro), coded (and every label in its dictionary)
    and matched (and a ZIP in the grid). One aggregation over the scored
    requests, partial per task.
    """
    scored = _scored_detail(unique_requests(requests), schools, mapping, mapping_metro, predictions)
    micros = F.unix_micros("submitted_at")
    day = F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
    s = F.col("status")
    return scored.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count_if(F.col("complete")).alias("complete"),
        F.count_if(~s.isin("incomplete", "unknown_metro")).alias("resolved"),
        F.count_if(s.isin("no_match", "ok")).alias("coded"),
        F.count_if(s == "ok").alias("matched"))


def ok_requests(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("status") == "ok")


def zip_image_urls(scored: DataFrame, prefix: str = IMAGE_PREFIX) -> DataFrame:
    """The map image link of each successful recommendation."""
    return ok_requests(scored).select("request_id", "zipcode",
                                      image_url(prefix, "zipcode").alias("url"))


def request_status_summary(scored: DataFrame) -> DataFrame:
    """Scored requests counted by metro and outcome."""
    return scored.groupBy("cbsa", "status").agg(F.count(F.lit(1)).alias("requests"))


def recommendation_popularity(scored: DataFrame) -> DataFrame:
    """Per metro, ZIPs by how often they were recommended, with their share.

    The window runs on per-(metro, ZIP) counts, at most one row per ZIP.
    """
    counts = (ok_requests(scored).groupBy("cbsa", "zipcode")
              .agg(F.count(F.lit(1)).alias("requests")))
    metro = Window.partitionBy("cbsa")
    order = metro.orderBy(F.col("requests").desc(), F.col("zipcode").asc())
    return (counts.withColumn("share", F.col("requests") / F.sum("requests").over(metro))
            .withColumn("position", F.row_number().over(order)))


def label_popularity(requests: DataFrame) -> DataFrame:
    """How often each label of each field is chosen, per metro title."""
    long = unique_requests(requests).unpivot(
        ["request_id", "cbsatitle"], PREFERENCE_FIELDS, "field", "label")
    return long.groupBy("cbsatitle", "field", "label").agg(F.count(F.lit(1)).alias("requests"))


def dictionary_conflicts(mapping: DataFrame, mapping_metro: DataFrame) -> DataFrame:
    """Labels that map to two or more codes within one dictionary."""
    g = (mapping.groupBy("type", F.lit(None).cast("int").alias("cbsa"), "bucket")
         .agg(F.array_sort(F.collect_set("dummy")).alias("codes")))
    m = (mapping_metro.groupBy(F.col("kind").alias("type"), "cbsa", "bucket")
         .agg(F.array_sort(F.collect_set("dummy")).alias("codes")))
    return g.unionByName(m).where(F.size("codes") >= 2)


def metro_title_conflicts(schools: DataFrame) -> DataFrame:
    """Metros under several titles and titles shared by several metros."""
    pairs = schools.groupBy("cbsa", "cbsatitle").agg(F.count(F.lit(1)).alias("rows"))
    titles = Window.partitionBy("cbsa")
    metros = Window.partitionBy("cbsatitle")
    flagged = (pairs.withColumn("_t", F.count(F.lit(1)).over(titles))
               .withColumn("_m", F.count(F.lit(1)).over(metros)))
    return flagged.where((F.col("_t") >= 2) | (F.col("_m") >= 2)).select("cbsa", "cbsatitle", "rows")


def grid_coverage(predictions: DataFrame, census_2020: DataFrame) -> DataFrame:
    """Per metro: grid size, repeated and conflicting keys, null and orphan predictions."""
    per_key = predictions.groupBy("cbsa", *GRID_CODE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("pred").alias("preds"),
        F.count_if(F.col("pred").isNull()).alias("nulls"))
    keys = per_key.groupBy("cbsa").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("n") >= 2).alias("repeated_keys"),
        F.count_if(F.col("preds") >= 2).alias("conflicting_keys"),
        F.sum("nulls").alias("null_preds"))
    census_zips = census_2020.select(F.col("zipcode").alias("_z")).distinct()
    zips = predictions.where(F.col("pred").isNotNull()).select("cbsa", "pred").distinct()
    zips = zips.join(census_zips, zips["pred"] == census_zips["_z"], "left")
    zips = zips.groupBy("cbsa").agg(
        F.count(F.lit(1)).alias("zips"),
        F.count_if(F.col("_z").isNull()).alias("zips_without_census"))
    out = keys.join(zips, "cbsa", "left")
    return out.select("cbsa", "rows", "keys", "repeated_keys", "conflicting_keys",
                      "null_preds", F.coalesce("zips", F.lit(0)).alias("zips"),
                      F.coalesce("zips_without_census", F.lit(0)).alias("zips_without_census"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the tests compare the operators above with it.

_DEDUP_REQUESTS = "(SELECT DISTINCT * FROM requests)"
_MISSING = " OR ".join(f"{f} IS NULL OR {f} = ''" for f in PREFERENCE_FIELDS)
_MISSING_LIST = ", ".join(f"CASE WHEN {f} IS NULL OR {f} = '' THEN '{f}' END"
                          for f in PREFERENCE_FIELDS)

VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, NOT ({_MISSING}) AS complete,
       CASE WHEN {_MISSING} THEN concat_ws(',', {_MISSING_LIST}) END AS missing
FROM {_DEDUP_REQUESTS}
"""

_RESOLVED = f"""
(SELECT r.*, d.cbsa AS cbsa FROM {_DEDUP_REQUESTS} r
 LEFT JOIN (SELECT cbsatitle AS t, min(cbsa) AS cbsa FROM listings_enriched_final
            WHERE cbsatitle <> '' GROUP BY cbsatitle) d ON r.cbsatitle = d.t)
"""

RESOLVE_METRO_SQL = f"SELECT request_id, cbsatitle, cbsa FROM {_RESOLVED}"

_GLOBAL_JOINS = "\n".join(
    f"LEFT JOIN (SELECT bucket, min(dummy) AS d FROM mapping WHERE type = '{t}' GROUP BY bucket)"
    f" g{i} ON r.{f} = g{i}.bucket" for i, (f, t, _) in enumerate(GLOBAL_PREFERENCES))
_METRO_JOINS = "\n".join(
    f"LEFT JOIN (SELECT cbsa, bucket, min(dummy) AS d FROM mapping_metro WHERE kind = '{k}'"
    f" GROUP BY cbsa, bucket) m{i} ON r.cbsa = m{i}.cbsa AND r.{f} = m{i}.bucket"
    for i, (f, k, _) in enumerate(METRO_PREFERENCES))
_CODE_COLS = ", ".join(
    [f"g{i}.d AS {c}" for i, (_, _, c) in enumerate(GLOBAL_PREFERENCES)]
    + [f"m{i}.d AS {c}" for i, (_, _, c) in enumerate(METRO_PREFERENCES)])

_ENCODED = f"""
(SELECT r.request_id, r.cbsa, NOT ({_MISSING}) AS complete, {_CODE_COLS}
 FROM {_RESOLVED} r
 {_GLOBAL_JOINS}
 {_METRO_JOINS})
"""

ENCODE_PREFERENCES_SQL = f"""
SELECT request_id, cbsa, {", ".join(GRID_CODE_COLUMNS)} FROM {_ENCODED}
WHERE complete AND cbsa IS NOT NULL
"""

_ALL_CODES = " AND ".join(f"e.{c} IS NOT NULL" for c in GRID_CODE_COLUMNS)
_KEY_MATCH = " AND ".join(f"e.{c} = g.{c}" for c in ["cbsa", *GRID_CODE_COLUMNS])

RECOMMEND_ZIP_BATCH_SQL = f"""
WITH grid AS (
  SELECT cbsa, {", ".join(GRID_CODE_COLUMNS)}, min(pred) AS pred FROM predictions
  WHERE pred IS NOT NULL GROUP BY ALL)
SELECT e.request_id,
       CASE WHEN e.complete THEN e.cbsa END AS cbsa,
       CASE WHEN NOT e.complete THEN 'incomplete'
            WHEN e.cbsa IS NULL THEN 'unknown_metro'
            WHEN NOT ({_ALL_CODES}) THEN 'unknown_label'
            WHEN g.pred IS NULL THEN 'no_match' ELSE 'ok' END AS status,
       CASE WHEN e.complete AND e.cbsa IS NOT NULL AND {_ALL_CODES} THEN g.pred END AS zipcode
FROM {_ENCODED} e LEFT JOIN grid g ON {_KEY_MATCH}
"""

ZIP_IMAGE_URL_SQL = f"""
SELECT request_id, zipcode, '{IMAGE_PREFIX}' || zipcode || '.webp' AS url
FROM ({RECOMMEND_ZIP_BATCH_SQL}) WHERE status = 'ok'
"""

REQUEST_STATUS_SUMMARY_SQL = f"""
SELECT cbsa, status, count(*) AS requests FROM ({RECOMMEND_ZIP_BATCH_SQL}) GROUP BY ALL
"""

RECOMMENDATION_POPULARITY_SQL = f"""
WITH c AS (SELECT cbsa, zipcode, count(*) AS requests FROM ({RECOMMEND_ZIP_BATCH_SQL})
           WHERE status = 'ok' GROUP BY ALL)
SELECT cbsa, zipcode, requests, requests / sum(requests) OVER (PARTITION BY cbsa) AS share,
       CAST(row_number() OVER (PARTITION BY cbsa ORDER BY requests DESC, zipcode) AS INT) AS position
FROM c
"""

LABEL_POPULARITY_SQL = "\nUNION ALL\n".join(
    f"SELECT cbsatitle, '{f}' AS field, {f} AS label, count(*) AS requests "
    f"FROM {_DEDUP_REQUESTS} GROUP BY cbsatitle, {f}" for f in PREFERENCE_FIELDS)

METRO_DIRECTORY_SQL = """
SELECT cbsa, cbsatitle, CAST(row_number() OVER (ORDER BY cbsa, cbsatitle) AS INT) AS position
FROM (SELECT DISTINCT cbsa, cbsatitle FROM listings_enriched_final)
"""

OPTION_CATALOG_SQL = f"""
SELECT DISTINCT type, dummy, bucket FROM mapping
WHERE type IN ({", ".join(f"'{t}'" for t in FORM_TYPES)})
"""

METRO_OPTIONS_SQL = """
SELECT DISTINCT kind, cbsa, dummy, bucket FROM mapping_metro WHERE kind IN ('price', 'age')
"""

COMBINE_PREDICTIONS_SQL = f"""
SELECT cbsa, {", ".join(GRID_CODE_COLUMNS)}, min(pred) AS pred, count(*) AS rows
FROM predictions GROUP BY ALL
"""

DICTIONARY_CONFLICTS_SQL = """
SELECT type, CAST(NULL AS INT) AS cbsa, bucket, list_sort(list(DISTINCT dummy)) AS codes
FROM mapping GROUP BY type, bucket HAVING count(DISTINCT dummy) >= 2
UNION ALL
SELECT kind AS type, cbsa, bucket, list_sort(list(DISTINCT dummy)) AS codes
FROM mapping_metro GROUP BY kind, cbsa, bucket HAVING count(DISTINCT dummy) >= 2
"""

METRO_TITLE_CONFLICTS_SQL = """
WITH p AS (SELECT cbsa, cbsatitle, count(*) AS rows FROM listings_enriched_final GROUP BY ALL)
SELECT cbsa, cbsatitle, rows FROM p
WHERE cbsa IN (SELECT cbsa FROM p GROUP BY cbsa HAVING count(*) >= 2)
   OR cbsatitle IN (SELECT cbsatitle FROM p GROUP BY cbsatitle HAVING count(*) >= 2)
"""

GRID_COVERAGE_SQL = f"""
WITH k AS (SELECT cbsa, count(*) AS n, count(DISTINCT pred) AS preds,
                  count(*) FILTER (WHERE pred IS NULL) AS nulls
           FROM predictions GROUP BY cbsa, {", ".join(GRID_CODE_COLUMNS)}),
     z AS (SELECT p.cbsa, count(*) AS zips,
                  count(*) FILTER (WHERE p.pred NOT IN (SELECT zipcode FROM census_final_2020))
                    AS zips_without_census
           FROM (SELECT DISTINCT cbsa, pred FROM predictions WHERE pred IS NOT NULL) p
           GROUP BY p.cbsa)
SELECT k.cbsa, sum(n) AS rows, count(*) AS keys, count(*) FILTER (WHERE n >= 2) AS repeated_keys,
       count(*) FILTER (WHERE preds >= 2) AS conflicting_keys, sum(nulls) AS null_preds,
       coalesce(any_value(z.zips), 0) AS zips,
       coalesce(any_value(z.zips_without_census), 0) AS zips_without_census
FROM k LEFT JOIN z ON k.cbsa = z.cbsa GROUP BY k.cbsa
"""

REQUEST_FUNNEL_DAILY_SQL = f"""
WITH s AS ({RECOMMEND_ZIP_BATCH_SQL}),
     r AS (SELECT request_id, any_value(submitted_at) AS submitted_at FROM requests GROUP BY ALL)
SELECT CAST(timezone('UTC', r.submitted_at) AS DATE) AS day, count(*) AS submitted,
       count(*) FILTER (WHERE s.status <> 'incomplete') AS complete,
       count(*) FILTER (WHERE s.status NOT IN ('incomplete', 'unknown_metro')) AS resolved,
       count(*) FILTER (WHERE s.status IN ('no_match', 'ok')) AS coded,
       count(*) FILTER (WHERE s.status = 'ok') AS matched
FROM s JOIN r ON s.request_id = r.request_id GROUP BY 1
"""
