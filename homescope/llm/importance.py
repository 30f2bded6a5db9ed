"""Importance resampling: keep the documents that look most like good text.

Two generative models over hashed byte n-grams are compared: one of the target
text (labelled good, not toxic), one of all text. The log ratio of a document's
probabilities under both is its importance weight. Adding Gumbel noise to the
log weights and taking the k largest draws k documents without replacement,
each in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.common import LABELLED_ROWS, best_threshold, labelled_documents, read_corpus
from homescope.session import shared_root

NGRAM = 4
BUCKETS = 1 << 16
CHUNK = 1 << 20
SEED = 11
RANK_STEPS = 1024
MULTIPLIER = np.uint32(0x9E3779B1)


def ngram_buckets(text: bytes, n: int = NGRAM) -> Iterator[np.ndarray]:
    """Bucket numbers of the text's byte ``n``-grams, in bounded parts."""
    for at in range(0, len(text), CHUNK):
        part = np.frombuffer(text, np.uint8)[at:at + CHUNK + n - 1].astype(np.uint32)
        count = max(0, len(part) - n + 1)
        mixed = np.zeros(count, np.uint32)
        for i in range(n):
            mixed = (mixed ^ part[i:i + count]) * MULTIPLIER
            mixed ^= mixed >> np.uint32(15)
        yield mixed % np.uint32(BUCKETS)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, n) over all texts of a partition: at most ``BUCKETS`` rows."""
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            for buckets in ngram_buckets(text.as_py()):
                total += np.bincount(buckets, minlength=BUCKETS)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])],
                                     names=["bucket", "n"])


def bucket_probabilities(docs: DataFrame) -> np.ndarray:
    """Smoothed share of each n-gram bucket over the whole texts of ``docs``."""
    rows = (docs.where(F.col("text").isNotNull()).select(F.col("text").cast("binary").alias("text"))
            .mapInArrow(_count_buckets, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.ones(BUCKETS)
    counts[rows["bucket"].to_numpy(np.int64)] += rows["n"].to_numpy(float)
    return counts / counts.sum()


def log_weight(text: Column, log_ratio: np.ndarray) -> Column:
    """Sum of ``log_ratio`` over the text's n-grams; null for a text too short to have any."""

    def total(text: bytes) -> float | None:
        sums = [log_ratio[b].sum() for b in ngram_buckets(text) if len(b)]
        return float(sum(sums)) if sums else None

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([total(t.as_py() or b"") for t in texts], pa.float64())

    return weigh(text.cast("binary"))


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """Standard Gumbel noise that depends on the document's id alone."""
    steps = 1 << 52
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(steps)) + 0.5) / steps
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest value of the one double column of ``values``, exactly.

    Each pass counts the values in equal steps of the range that holds the
    answer, and goes on with the step that holds it. Values never leave the
    executors. Without a k-th value the result is minus infinity.
    """
    values = values.toDF("value").where("value is not null")
    low, high, count = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if k < 1 or not count:
        return float("inf")
    if k >= count:
        return float("-inf")
    while low < high:
        width = (high - low) / RANK_STEPS
        step = F.least(F.floor((F.col("value") - low) / width), F.lit(RANK_STEPS - 1))
        steps = (values.where(F.col("value").between(low, high)).groupBy(step.alias("step"))
                 .agg(F.count("*").alias("n"), F.min("value").alias("low"),
                      F.max("value").alias("high")).orderBy(F.desc("step")).collect())
        for row in steps:
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def least_good_weight(weight: np.ndarray, good: np.ndarray) -> float:
    """The weight that separates good from bad rows with the fewest wrong decisions."""
    return -best_threshold(-weight, ~good)


def resampling_key(docs: DataFrame, labels: DataFrame,
                   labelled_rows: int = LABELLED_ROWS) -> tuple[Column, Column, float]:
    """(log weight, log weight plus noise, least key that is sampled) for ``docs``.

    The target model learns from at most ``labelled_rows`` labelled documents,
    the raw model from all documents. The sample is as large as the number of
    documents whose weight is at least that which best separates the labelled
    good documents from the bad ones. Without good labelled documents, all
    documents are sampled.
    """
    sample = labelled_documents(docs, labels, labelled_rows)
    target = bucket_probabilities(sample.where("quality = 1 and toxic = 0"))
    weight = log_weight(F.col("text"), np.log(target / bucket_probabilities(docs)))
    rated = (sample.select("doc_id", "quality", "toxic", weight.alias("weight")).toPandas().dropna()
             .sort_values(["doc_id", "weight"]))
    good = (rated["quality"].to_numpy() == 1) & (rated["toxic"].to_numpy() == 0)
    cut = least_good_weight(rated["weight"].to_numpy(), good) if good.any() else float("-inf")
    shared_root(docs.sparkSession)
    weights = docs.select("doc_id", weight.alias("weight")).checkpoint()
    k = weights.where(F.col("weight") >= cut).count()
    noise = gumbel(F.col("doc_id"))
    least = kth_largest(weights.select(F.col("weight") + noise), k)
    return weight, weight + noise, least


def rate(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, log_weight, kept) for each row of ``docs``.

    Null texts, and those too short for an n-gram, have the weight 0 and are not
    kept. Rows that share a ``doc_id``
    share their noise; equal keys at the end of the sample are all kept.
    """
    weight, key, least = resampling_key(docs, labels)
    return docs.select("doc_id", F.coalesce(weight, F.lit(0.0)).alias("log_weight"),
                       F.coalesce(key >= least, F.lit(False)).alias("kept"))


def keep_sampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that importance resampling draws, with all their columns."""
    _, key, least = resampling_key(docs, labels)
    return docs.where(key >= least)


def documents_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance weight of every document, and whether resampling keeps it."""
    return rate(read_corpus(spark, source_dir, "documents"),
                read_corpus(spark, source_dir, "labels"))
