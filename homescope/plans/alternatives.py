"""What to offer instead: fewest changes to a form, and ZIPs like a given one.

Both are exact nearest-neighbour searches within a metro. ``relaxed_preferences``
looks for the grid key that differs from a form's eleven codes in the fewest
places; ``similar_zips`` for the ZIPs closest on all area measures.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.constants import PREFERENCE_FIELDS, PROFILE_MEASURES
from homescope.operators.ranking import positions
from homescope.operators.tiles import tiles
from homescope.plans.recommend import encode_preferences, grid_lookup
from homescope.schemas import GRID_CODE_COLUMNS
from homescope.session import shared_root

CODES = len(GRID_CODE_COLUMNS)
# Forms one or two changes away from the grid are found by joins on the other codes.
MOST_MASKED = 2
NEAREST = "struct<changes:int,candidate:array<int>,zipcode:string>"
ASKED_TILE, GRID_TILE, ZIP_TILE = 256, 4096, 512
SIMILAR_ZIPS = 5
NUMERIC_MEASURES = [m for m in PROFILE_MEASURES if m != "val_ind"]


def _masked_match(asked: DataFrame, grid: DataFrame, masked: int) -> DataFrame:
    """(cbsa, codes, nearest) of the keys that equal a grid key but for ``masked`` codes.

    The grid keeps one candidate for each set of remaining codes, so a key meets
    as many candidates as there are ways to leave codes out, and no more.
    """
    ways = [F.struct(F.lit(way).alias("way"), F.array(*(
        F.col("codes")[i] for i in range(CODES) if i not in left_out)).alias("rest"))
        for way, left_out in enumerate(combinations(range(CODES), masked))]

    def without(df: DataFrame) -> DataFrame:
        return df.select("*", F.explode(F.array(*ways)).alias("_way")).select("*", "_way.*").drop("_way")

    near = (without(grid).groupBy("cbsa", "way", "rest")
            .agg(F.min(F.struct(F.lit(masked).alias("changes"), F.col("codes").alias("candidate"),
                                F.col("pred").alias("zipcode"))).alias("nearest")))
    return (without(asked).join(near.hint("merge"), ["cbsa", "way", "rest"])
            .groupBy("cbsa", "codes").agg(F.min("nearest").alias("nearest")))


def _nearest_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nearest grid key of each asked key, for pairs of tiles."""
    for batch in batches:
        for row in range(batch.num_rows):
            asked, grid = (batch[c][row].values.flatten().to_numpy().reshape(-1, CODES)
                           for c in ("codes", "candidate"))
            changes = np.zeros((len(asked), len(grid)), np.int32)
            for i in range(CODES):
                changes += asked[:, i, None] != grid[None, :, i]
            best = changes.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch["cbsa"][row].as_py()] * len(asked), pa.int32()),
                 batch["codes"][row].values, pa.array(changes.min(axis=1)),
                 batch["candidate"][row].values.take(pa.array(best)),
                 batch["zipcode"][row].values.take(pa.array(best))],
                names=["cbsa", "codes", "changes", "candidate", "zipcode"])


def _nearest_of_all(asked: DataFrame, grid: DataFrame) -> DataFrame:
    """(cbsa, codes, nearest) with every key compared to the metro's whole grid, in tiles."""
    candidates = grid.select("cbsa", F.col("codes").alias("candidate"), F.col("pred").alias("zipcode"))
    pairs = (tiles(asked, "cbsa", ["codes"], ASKED_TILE)
             .join(tiles(candidates, "cbsa", ["candidate", "zipcode"], GRID_TILE), "cbsa"))
    found = pairs.mapInArrow(_nearest_keys, "cbsa int, codes array<int>, changes int, "
                                            "candidate array<int>, zipcode string")
    return found.groupBy("cbsa", "codes").agg(
        F.min(F.struct("changes", "candidate", "zipcode")).alias("nearest"))


def relaxed_preferences(requests: DataFrame, schools: DataFrame, mapping: DataFrame,
                        mapping_metro: DataFrame, predictions: DataFrame) -> DataFrame:
    """The fewest preferences to change so that the grid recommends a ZIP.

    One row per fully coded form whose key has no recommendation: (request_id,
    cbsa, changes, zipcode, changed). ``changed`` lists the fields that differ
    from the nearest key with a ZIP, in form order, with that key's codes. Of
    equally near keys the one with the smallest codes is taken. All three are
    null if the metro's grid names no ZIP at all. Each distinct key is searched
    once, however many forms ask for it. Every step is stored before the next,
    which keeps the plans short, and its keys are joined by sorting, never
    gathered for a broadcast.
    """
    shared_root(requests.sparkSession)
    grid = (grid_lookup(predictions).select("cbsa", F.array(*GRID_CODE_COLUMNS).alias("codes"), "pred")
            .checkpoint())
    coded = (encode_preferences(requests, schools, mapping, mapping_metro).dropna(subset=GRID_CODE_COLUMNS)
             .select("request_id", "cbsa", F.array(*GRID_CODE_COLUMNS).alias("codes")))
    unmatched = coded.join(grid.hint("merge"), ["cbsa", "codes"], "left_anti").checkpoint()
    found = unmatched.select("cbsa", "codes").distinct().withColumn("nearest", F.lit(None).cast(NEAREST))
    for masked in [*range(1, MOST_MASKED + 1), None]:
        found = found.checkpoint()
        asked = found.where("nearest is null").select("cbsa", "codes")
        near = _masked_match(asked, grid, masked) if masked else _nearest_of_all(asked, grid)
        found = (found.join(near.withColumnRenamed("nearest", "_near").hint("merge"), ["cbsa", "codes"], "left")
                 .select("cbsa", "codes", F.coalesce("nearest", "_near").alias("nearest")))
    found = found.checkpoint()
    differs = F.filter(F.array(*(
        F.struct(F.lit(field).alias("field"), F.col("nearest.candidate")[i].alias("code"),
                 F.col("codes")[i].alias("asked")) for i, field in enumerate(PREFERENCE_FIELDS))),
        lambda c: c["code"] != c["asked"])
    changed = F.transform(differs, lambda c: F.struct(c["field"].alias("field"), c["code"].alias("code")))
    return (unmatched.join(found.hint("merge"), ["cbsa", "codes"], "left")
            .select("request_id", "cbsa", "nearest.changes", "nearest.zipcode",
                    F.when(F.col("nearest").isNotNull(), changed).alias("changed")))


def _nearest_zips(n: int):
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``n`` nearest ZIPs of a tile for each ZIP of another."""
        for batch in batches:
            for row in range(batch.num_rows):
                a, b = (batch[c][row].values.flatten().to_numpy(zero_copy_only=False)
                        .reshape(-1, len(NUMERIC_MEASURES)) for c in ("scaled", "other_scaled"))
                zips, others = (np.array(batch[c][row].values.to_pylist(), object)
                                for c in ("zipcode", "similar_zip"))
                total, number = np.zeros((len(a), len(b))), np.zeros((len(a), len(b)))
                for i in range(a.shape[1]):
                    gap = a[:, i, None] - b[None, :, i]
                    known = ~np.isnan(gap)
                    total += np.where(known, gap, 0) ** 2
                    number += known
                with np.errstate(invalid="ignore"):
                    distance = np.round(np.sqrt(total / number), 6)
                distance[(number == 0) | (zips[:, None] == others[None, :])] = np.inf
                # The tile is in ZIP order, which a stable sort keeps among equals.
                order = np.argsort(distance, axis=1, kind="stable")[:, :n]
                best = np.take_along_axis(distance, order, axis=1)
                at, place = np.nonzero(np.isfinite(best))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["cbsa"][row].as_py()] * len(at), pa.int32()),
                     pa.array(zips[at], pa.string()), pa.array(others[order[at, place]], pa.string()),
                     pa.array(best[at, place])], names=["cbsa", "zipcode", "similar_zip", "distance"])

    return nearest


def similar_zips(profiles: DataFrame, n: int = SIMILAR_ZIPS) -> DataFrame:
    """The ``n`` ZIPs of the same metro most like each ZIP, numbered by ``position``.

    ``profiles`` holds the area measures of ``profiles.zip_profile``. Gaps are
    taken in standard deviations of the metro's ZIPs; the distance is the root of
    the mean squared gap over the measures that both ZIPs have, with 6 places. A
    measure that is the same all over the metro does not count. Equal distances
    go by ZIP. ZIPs without a common measure are never similar.
    """
    values = profiles.select("cbsa", "zipcode", *[F.col(m).cast("double").alias(m) for m in NUMERIC_MEASURES])
    spread = values.groupBy("cbsa").agg(*[
        F.when(F.min(m) != F.max(m), F.stddev_pop(m)).alias(f"_{m}") for m in NUMERIC_MEASURES])
    scaled = F.array(*(F.coalesce(F.col(m) / F.col(f"_{m}"), F.lit(float("nan"))) for m in NUMERIC_MEASURES))
    rows = values.join(spread, "cbsa").select("cbsa", "zipcode", scaled.alias("scaled"))
    others = rows.select("cbsa", F.col("zipcode").alias("similar_zip"), F.col("scaled").alias("other_scaled"))
    pairs = (tiles(rows, "cbsa", ["zipcode", "scaled"], ZIP_TILE)
             .join(tiles(others, "cbsa", ["similar_zip", "other_scaled"], ZIP_TILE), "cbsa"))
    near = pairs.mapInArrow(_nearest_zips(n), "cbsa int, zipcode string, similar_zip string, distance double")
    return (positions(near, ["zipcode"], [F.col("distance"), F.col("similar_zip")], limit=n)
            .select("zipcode", "position", "cbsa", "similar_zip", "distance"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the tests compare the operators above with it.

def relaxed_changes_sql(encoded_sql: str) -> str:
    """(request_id, cbsa, changes) from a comparison with every grid key of the metro."""
    differ = " + ".join(f"CAST(e.{c} <> g.{c} AS INT)" for c in GRID_CODE_COLUMNS)
    known = " AND ".join(f"e.{c} IS NOT NULL" for c in GRID_CODE_COLUMNS)
    return f"""
    SELECT e.request_id, e.cbsa, min({differ}) AS changes
    FROM ({encoded_sql}) e LEFT JOIN predictions g ON e.cbsa = g.cbsa AND g.pred IS NOT NULL
    WHERE {known} GROUP BY ALL HAVING coalesce(min({differ}), 1) > 0
    """


def similar_zips_sql(profile_sql: str, n: int = SIMILAR_ZIPS) -> str:
    spread = ", ".join(f"CASE WHEN min({m}) <> max({m}) THEN stddev_pop({m}) END AS {m}" for m in NUMERIC_MEASURES)
    gaps = ", ".join(f"pow((a.{m} - b.{m}) / s.{m}, 2)" for m in NUMERIC_MEASURES)
    return f"""
    WITH p AS ({profile_sql}), s AS (SELECT cbsa, {spread} FROM p GROUP BY cbsa),
         d AS (SELECT a.zipcode, a.cbsa, b.zipcode AS similar_zip,
                      round(sqrt(list_avg([{gaps}])), 6) AS distance
               FROM p a JOIN p b ON a.cbsa = b.cbsa AND a.zipcode <> b.zipcode JOIN s ON a.cbsa = s.cbsa)
    SELECT zipcode, CAST(row_number() OVER (PARTITION BY zipcode ORDER BY distance, similar_zip) AS INT)
             AS position, cbsa, similar_zip, distance
    FROM d WHERE distance IS NOT NULL QUALIFY position <= {n}
    """
