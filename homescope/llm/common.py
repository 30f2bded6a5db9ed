"""Corpus tables, bounded sets of labelled documents, thresholds learned from them."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.sources.tables import table_path

LABELLED_ROWS = 20_000
CACHED_WORDS = 300_000
FILTER_BITS = 24


class WordHashes(dict):
    """64-bit hashes of words (bytes); a bounded number is kept for reuse."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix64(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hashes that depend on ``state`` and ``value``, in this order (unsigned 64-bit)."""
    x = state * np.uint64(0x9E3779B97F4A7C15) + value
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def read_corpus(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def labelled_documents(docs: DataFrame, labels: DataFrame,
                       rows: int = LABELLED_ROWS) -> DataFrame:
    """(doc_id, text, quality, toxic) of at most ``rows`` labelled documents.

    The labels are taken in the order of a hash of ``doc_id``, so the choice is
    random but repeatable. They number at most ``rows``, which bounds the
    broadcast; the documents themselves are not shuffled.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select("doc_id", "quality", F.coalesce("toxic", F.lit(0)).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "toxic").limit(rows))
    return (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id"))


def likely_among(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` occur in ``wanted``, and perhaps a few others.

    Placed before a join, this keeps most rows without a partner out of its
    shuffle. The broadcast filter has at most ``2 ** FILTER_BITS / 64`` rows,
    whatever the number of keys.
    """
    slot = F.shiftrightunsigned(F.xxhash64(*keys), 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(_slot % 64 as int))")
    bits = (wanted.select(slot.alias("_slot")).groupBy(F.expr("_slot div 64").alias("_place"))
            .agg(F.bit_or(bit).alias("_bits")))
    return (rows.withColumn("_slot", slot).withColumn("_place", F.expr("_slot div 64"))
            .join(F.broadcast(bits), "_place").where(F.col("_bits").bitwiseAND(bit) != 0)
            .select(rows.columns))


def best_threshold(score: np.ndarray, bad: np.ndarray) -> float:
    """The score from which most rows are ``bad``: the cut with the fewest wrong decisions.

    Infinite if the rows hold no bad ones, so that nothing is rejected.
    """
    order = np.argsort(-score, kind="stable")
    score, bad = score[order], bad[order]
    gain = np.cumsum(np.where(bad, 1, -1))
    last = np.append(score[1:] != score[:-1], True)
    gain = np.where(last, gain, 0)
    if not len(gain) or gain.max() <= 0:
        return float("inf")
    cut = int(gain.argmax())
    return float(score[cut] if cut + 1 == len(score) else (score[cut] + score[cut + 1]) / 2)
