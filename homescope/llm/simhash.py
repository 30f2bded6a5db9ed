"""Near-duplicate groups from SimHash fingerprints compared tile by tile.

Equal fingerprints are reduced to one row first. The distinct fingerprints are
then laid out in tiles by the population count of each of their four 16-bit
segments. Two fingerprints that differ in at most ``radius`` bits have segment
counts that differ by at most ``radius`` in total, so all other tile pairs are
skipped. The remaining pairs are compared exactly with numpy: exclusive or,
then bit counts. Connected links form the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.common import read_corpus
from homescope.operators.components import connected_components
from homescope.session import shared_root

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
SEGMENTS = 4
SEGMENT_BITS = 16
TILE_ROWS = 1024
CHUNK = 50_000


def text_fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    Words are runs of non-blank characters, with A-Z in lower case. A bit is 1
    if it is set in over half of the shingles' hashes. A text without words
    gives 0; one with fewer than ``words`` words is one shingle.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    count = len(tokens) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, count, CHUNK):
        part = tokens[start:start + CHUNK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a column of type long; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py() or b"", words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def spanning_links(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each linked node to the smallest node of its group.

    ``left[i]`` and ``right[i]`` are linked nodes below ``size``. The result
    joins the same nodes with fewer than ``size`` links.
    """
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        lower = label.copy()
        np.minimum.at(lower, left, low)
        np.minimum.at(lower, right, low)
        lower = lower[lower]
        if np.array_equal(lower, label):
            node = np.flatnonzero(label != np.arange(size))
            return node, label[node]
        label = lower


def within_radius(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Matrix of the fingerprint pairs that differ in at most ``radius`` bits."""
    # The bits of a signed integer would be counted on its absolute value.
    return np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= radius


def _compare_tiles(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, roots = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for a, b in zip(batch["a"], batch["b"]):
                a = a.values.to_numpy(zero_copy_only=False)
                b = b.values.to_numpy(zero_copy_only=False)
                i, j = np.nonzero(within_radius(a, b, radius))
                both = np.concatenate([a, b])
                # A tile compared with itself holds each fingerprint twice; those links
                # join equal values and change nothing.
                node, root = spanning_links(i, j + len(a), len(both))
                members.append(both[node])
                roots.append(both[root])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(members)), pa.array(np.concatenate(roots))],
                names=["fp", "root"])

    return compare


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(fp, root) links that join all distinct ``fp`` within ``radius`` bits.

    The links of a tile pair span its groups; they are not all pairs. Large
    tiles are split by a hash into parts of about ``TILE_ROWS`` fingerprints,
    so no task holds more than two parts at a time.
    """
    side = SEGMENT_BITS + 1
    mask = (1 << SEGMENT_BITS) - 1
    counts = [F.bit_count(F.shiftrightunsigned("fp", SEGMENT_BITS * s).bitwiseAND(F.lit(mask)))
              for s in range(SEGMENTS)]
    placed = fingerprints.select("fp", F.array(*counts).alias("counts"))
    # At most 17^4 different tiles exist, which bounds this broadcast.
    sizes = placed.groupBy("counts").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    tiles = (placed.join(F.broadcast(sizes), "counts")
             .groupBy("counts", F.pmod(F.xxhash64("fp"), "parts").alias("part"))
             .agg(F.collect_list("fp").alias("fps")))
    shifts = [d for d in product(range(-radius, radius + 1), repeat=SEGMENTS)
              if sum(map(abs, d)) <= radius and d >= (0,) * SEGMENTS]
    left = (tiles.select(
        F.col("fps").alias("a"), F.col("part").alias("part_a"), F.col("counts").alias("counts_a"),
        F.explode(F.array(*(F.array(*map(F.lit, d)) for d in shifts))).alias("shift"))
        .withColumn("counts", F.zip_with("counts_a", "shift", lambda c, d: c + d))
        .where(F.forall("counts", lambda c: c.between(0, side - 1))))
    pairs = (left.join(tiles, "counts")
             .where((F.col("counts_a") != F.col("counts")) | (F.col("part_a") <= F.col("part")))
             .select("a", F.col("fps").alias("b")))
    return pairs.mapInArrow(_compare_tiles(radius), "fp long, root long").where("fp != root")


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS,
                          radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per row of ``docs``.

    ``fingerprint`` has 16 lower-case hex digits. ``component_id`` is the
    smallest ``doc_id`` that links of at most ``radius`` differing bits reach,
    the document itself included; it is null only where no document of the
    group has a ``doc_id``. Empty and null texts share the fingerprint 0.
    """
    shared_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), words).alias("fp")).checkpoint()
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = near_links(groups.select("fp"), radius)
    edges = links.union(links.select("root", "root"))
    linked = connected_components(edges, "fp", "root")
    rooted = (groups.join(linked, "fp", "left")
              .withColumn("component", F.coalesce("component", "fp")))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(rooted.join(smallest, "component").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS,
                           radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of their group.

    Rows that repeat a ``doc_id`` count as one document, of which one row stays.
    Rows without a ``doc_id`` cannot be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, words, radius)
    dropped = groups.where("doc_id != component_id").select("doc_id")
    identified = docs.where("doc_id is not null")
    kept = identified.join(dropped, "doc_id", "left_anti").select(docs.columns)
    return kept.dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def documents_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_corpus(spark, source_dir, "documents"))
