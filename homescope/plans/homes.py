"""Homes over time and homes that fit: listing history, supply at a moment, matches.

``listing_history`` turns scrapes into versions with validity times. Supply at
the moment a form was sent is counted from the versions' starts and ends, and
``matching_homes`` lists the homes that fit a form's own wishes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homescope.constants import SAMPLE_LISTINGS
from homescope.functions.keys import strip_space, zip5
from homescope.operators.latest import preference_order
from homescope.operators.ranking import positions
from homescope.plans.places import LISTING_COLUMNS, LISTING_UPSERT_SQL, newest_first
from homescope.plans.recommend import ok_requests, unique_requests

VERSIONED = ["streetAddress", "city", "state", "zipcode", "hometype_cd", "sqft", "bedrooms",
             "bathrooms", "yearbuilt"]
# Number wishes of the form: request field, dictionary and the listing column they are about.
NUMBER_WISHES = [("bedroom", "Bedroom", "bedrooms"), ("sqft", "Sqft", "sqft"),
                 ("year_built", "Yearbuilt", "yearbuilt")]


def listing_history(listing: DataFrame) -> DataFrame:
    """Every version of each scraped listing with the time it was valid.

    Rows of one listing and time are reduced to the one that the current-listings
    table would keep, so late, repeated and reordered rows change nothing. A new
    version starts where a versioned column changes; ``changed`` names these
    columns. ``valid_to`` is the next version's start, null for the last.
    """
    rows = listing.select(*LISTING_COLUMNS).withColumn("zipcode", zip5("zipcode"))
    states = (rows.groupBy("listing_id", "scraped_at")
              .agg(F.min(preference_order(newest_first(), ["source", *VERSIONED])).alias("_w"))
              .select("listing_id", "scraped_at", *[F.col(f"_w._v_{c}").alias(c) for c in VERSIONED]))
    by_time = Window.partitionBy("listing_id").orderBy("scraped_at")
    before = F.lag(F.struct(*VERSIONED)).over(by_time)
    differs = F.concat_ws(",", *[F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(c)), F.lit(c))
                                 for c in VERSIONED])
    starts = (states.withColumn("_before", before)
              .withColumn("changed", F.when(F.col("_before").isNotNull(), differs))
              .where(F.col("changed").isNull() | (F.col("changed") != "")))
    return starts.select(
        "listing_id", F.row_number().over(by_time).alias("version"), F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(by_time).alias("valid_to"), "changed", *VERSIONED)


def _day(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(86_400_000_000))


def homes_at_submission(requests: DataFrame, scored: DataFrame, history: DataFrame) -> DataFrame:
    """Homes on offer in each request's recommended ZIP when the form was sent.

    A version adds one home from its start and takes it away at its end. The
    changes are summed per ZIP and day first; the count is the sum of all earlier
    days plus the changes of that day up to the moment. So no task sees more of a
    large ZIP than one day's changes.
    """
    asked = (ok_requests(scored).select("request_id", "zipcode")
             .join(unique_requests(requests).select("request_id", "submitted_at"), "request_id"))
    change = history.where(F.col("zipcode").isNotNull()).select("zipcode", F.inline(F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("change"))))).where(F.col("at").isNotNull())
    moments = (change.groupBy("zipcode", "at").agg(F.sum("change").alias("change"))
               .select("zipcode", "at", "change", F.lit(None).cast("long").alias("request_id"))
               .unionByName(asked.select("zipcode", F.col("submitted_at").alias("at"),
                                         F.lit(0).cast("long").alias("change"), "request_id"))
               .withColumn("day", _day(F.col("at"))))
    days = moments.groupBy("zipcode", "day").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("zipcode").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("zipcode", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("opening"))
    # Changes at the very moment count: the default frame takes in rows of the same time.
    so_far = Window.partitionBy("zipcode", "day").orderBy("at")
    return (moments.withColumn("within", F.sum("change").over(so_far)).where(F.col("request_id").isNotNull())
            .join(opening, ["zipcode", "day"])
            .select("request_id", F.col("at").alias("submitted_at"), "zipcode",
                    (F.col("opening") + F.col("within")).alias("homes")))


def label_range(label: str) -> tuple[float, float, bool] | None:
    """(least, most, whether ``most`` itself fits) of a number label, or None if it is none.

    ``under 4`` and ``before 1950`` mean less than that, ``4+`` and ``2010 or
    later`` that or more, ``2-3`` anything from 2 to below 4, and ``3`` exactly 3.
    """
    text = re.sub(r",|\bbedrooms?\b", "", label.lower()).strip()
    infinity = float("inf")
    if found := re.fullmatch(r"(?:under|before)\s+(\d+)", text):
        return -infinity, float(found[1]), False
    if found := re.fullmatch(r"(\d+)\s*(?:\+|\s+or later)", text):
        return float(found[1]), infinity, True
    if found := re.fullmatch(r"(\d+)\s*-\s*(\d+)", text):
        return float(found[1]), float(found[2]) + 1, False
    return (float(text), float(text), True) if re.fullmatch(r"\d+", text) else None


def _fitting_labels(labels: list[str], value: str) -> Column:
    """Those of ``labels`` that the column ``value`` fits."""
    ranges = [(label, *r) for label in labels if (r := label_range(label))]
    x = F.col(value).cast("double")
    fits = [F.when((x >= low) & ((x < high) | (F.lit(closed) & (x == high))), F.lit(label))
            for label, low, high, closed in ranges]
    return F.array_compact(F.array(*fits)) if fits else F.array().cast("array<string>")


def _home_type(x: str) -> Column:
    return F.lower(strip_space(F.replace(F.col(x), F.lit("_"), F.lit(" "))))


def matching_homes(requests: DataFrame, scored: DataFrame, mapping: DataFrame, current: DataFrame,
                   n: int = SAMPLE_LISTINGS) -> DataFrame:
    """Up to ``n`` current homes in each request's recommended ZIP that fit its wishes.

    Each home is put under every combination of labels that it fits, and only the
    first ``n`` homes per ZIP and combination are kept, in address order. Requests
    then find their homes by an equality join, so a popular ZIP is neither
    compared with every request nor gathered in one task.
    """
    # The form's dictionaries are option lists; their size does not grow with the data.
    options = mapping.where(F.col("type").isin([t for _, t, _ in NUMBER_WISHES])).select(
        "type", "bucket").distinct().orderBy("type", "bucket").collect()
    homes = current.where(F.col("zipcode").isNotNull()).select(
        "zipcode", "listing_id", "streetAddress", _home_type("hometype_cd").alias("home_type"),
        *[_fitting_labels([o["bucket"] for o in options if o["type"] == kind], value).alias(field)
          for field, kind, value in NUMBER_WISHES])
    for field, _, _ in NUMBER_WISHES:
        homes = homes.withColumn(field, F.explode(field))
    wish = ["zipcode", "home_type", *[field for field, _, _ in NUMBER_WISHES]]
    first = positions(homes, wish, [F.col("streetAddress").asc_nulls_last(), F.col("listing_id")], limit=n)
    asked = (ok_requests(scored).select("request_id", "zipcode")
             .join(unique_requests(requests).select(
                 "request_id", F.lower(strip_space("home_type")).alias("home_type"), *wish[2:]), "request_id"))
    return asked.join(first, wish).select("request_id", "position", "zipcode", "listing_id", "streetAddress")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the tests compare the operators above with it.

_LISTING_ROWS = LISTING_UPSERT_SQL.split("WITH r AS (")[1].split("FROM listing)")[0] + "FROM listing"
_ORDER = ", ".join(f"{c} NULLS LAST" for c in ["source", *VERSIONED])
_STATE = "{" + ", ".join(f"'{c}': {c}" for c in VERSIONED) + "}"
_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in VERSIONED)

LISTING_HISTORY_SQL = f"""
WITH r AS ({_LISTING_ROWS}),
     s AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY listing_id, scraped_at ORDER BY {_ORDER}) = 1),
     l AS (SELECT *, lag({_STATE}) OVER w AS b, row_number() OVER w AS rn
           FROM s WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)),
     v AS (SELECT *, CASE WHEN rn > 1 THEN concat_ws(',', {_CHANGES}) END AS changed FROM l)
SELECT listing_id, CAST(row_number() OVER w AS INT) AS version, scraped_at AS valid_from,
       lead(scraped_at) OVER w AS valid_to, changed, {", ".join(VERSIONED)}
FROM v WHERE rn = 1 OR changed <> '' WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)
"""


def homes_at_submission_sql(scored_sql: str) -> str:
    return f"""
    WITH s AS ({scored_sql}), h AS ({LISTING_HISTORY_SQL}), r AS (SELECT DISTINCT request_id, submitted_at FROM requests)
    SELECT s.request_id, r.submitted_at, s.zipcode, count(h.listing_id) AS homes
    FROM s JOIN r ON s.request_id = r.request_id
    LEFT JOIN h ON h.zipcode = s.zipcode AND h.valid_from <= r.submitted_at
               AND (h.valid_to IS NULL OR h.valid_to > r.submitted_at)
    WHERE s.status = 'ok' GROUP BY ALL
    """


def _fits_sql(label: str, value: str) -> str:
    text = f"trim(regexp_replace(replace(lower({label}), ',', ''), '\\bbedrooms?\\b', '', 'g'))"
    numbers = f"CAST(regexp_extract_all({text}, '[0-9]+') AS DOUBLE[])"
    return (f"CASE WHEN regexp_matches({text}, '^(under|before) +[0-9]+$') THEN {value} < {numbers}[1] "
            f"WHEN regexp_matches({text}, '^[0-9]+(\\+| or later)$') THEN {value} >= {numbers}[1] "
            f"WHEN regexp_matches({text}, '^[0-9]+-[0-9]+$') THEN {value} >= {numbers}[1] AND {value} < {numbers}[2] + 1 "
            f"WHEN regexp_matches({text}, '^[0-9]+$') THEN {value} = {numbers}[1] ELSE false END")


def matching_homes_sql(scored_sql: str) -> str:
    fits = " AND ".join(_fits_sql(f"r.{field}", f"c.{value}") for field, _, value in NUMBER_WISHES)
    return f"""
    WITH s AS ({scored_sql}), c AS ({LISTING_UPSERT_SQL}), r AS (SELECT DISTINCT * FROM requests)
    SELECT s.request_id, CAST(row_number() OVER (PARTITION BY s.request_id
             ORDER BY c.streetAddress NULLS LAST, c.listing_id) AS INT) AS position,
           s.zipcode, c.listing_id, c.streetAddress
    FROM s JOIN r ON s.request_id = r.request_id JOIN c ON c.zipcode = s.zipcode
    WHERE s.status = 'ok' AND trim(lower(r.home_type)) = trim(lower(replace(c.hometype_cd, '_', ' '))) AND {fits}
    QUALIFY position <= {SAMPLE_LISTINGS}
    """
