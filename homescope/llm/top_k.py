"""Exact top-k search by inner product with MaxScore pruning.

Vectors are treated as documents and their components as terms. Rows are dealt
into shards; a shard stores its rows by component. For each query the largest
contribution that a component can add is known per shard. The components that
cannot lift a row to the current k-th score, even together, are non-essential.
Only essential components are summed for all rows; the others are added one by
one, and only for rows that can still compete. The shards' results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homescope.llm.common import read_corpus

K = 5
SCALE = 256
SHARD_ROWS = 4096
QUERY_ROWS = 512
QUERY_EVERY = 50
SEED_ROWS = 512


def scaled(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null if any is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


class Shard:
    """Rows of one shard, stored by component."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.terms = np.ascontiguousarray(rows[order].T)
        self.least, self.most = self.terms.min(axis=1), self.terms.max(axis=1)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best rows; ties go to smaller ids."""
        own = self.ids == query_id
        seeds = (query @ self.terms[:, :SEED_ROWS])[~own[:SEED_ROWS]]
        enough = np.partition(seeds, -k)[-k] if len(seeds) >= k else np.iinfo(np.int64).min
        bound = np.maximum(query * self.least, query * self.most)
        order = np.argsort(-bound, kind="stable")
        # What the components from each place on can add at most, together.
        rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)
        hopeless = np.flatnonzero(rest < enough)
        essential = int(hopeless[0]) if len(hopeless) else len(order)
        head = order[:essential]
        score = query[head] @ self.terms[head]
        alive = np.flatnonzero((score + rest[essential] >= enough) & ~own)
        score = score[alive]
        for place in range(essential, len(order)):
            term = order[place]
            score = score + query[term] * self.terms[term, alive]
            able = score + rest[place + 1] >= enough
            alive, score = alive[able], score[able]
        best = np.lexsort((self.ids[alive], -score))[:k]
        return self.ids[alive[best]], score[best]


def _matrix(rows: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """(ids, one row per vector) of a list of (id, vector) structs."""
    rows = rows.values
    ids = rows.field("id").to_numpy()
    return ids, rows.field("vector").flatten().to_numpy().reshape(len(ids), -1)


def _search_shards(k: int) -> Callable:
    """Each shard's rows come first, and then every block of queries: one shard is held at a time."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = None, None
        for batch in batches:
            for number, asks, vectors in zip(batch["shard"], batch["asks"], batch["vectors"]):
                if not asks.as_py():
                    held, shard = number, Shard(*_matrix(vectors))
                elif number == held:
                    found = [(query_id, *shard.search(query_id, query, k))
                             for query_id, query in zip(*_matrix(vectors))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found])),
                         pa.array(np.concatenate([f[1] for f in found])),
                         pa.array(np.concatenate([f[2] for f in found]))],
                        names=["query_id", "vec_id", "score"])

    return search


def _blocks(vectors: DataFrame, rows: int, count: int) -> DataFrame:
    """``vectors`` in blocks of about ``rows`` rows, dealt by a hash of the id."""
    blocks = max(1, math.ceil(count / rows))
    return (vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
            .agg(F.collect_set(F.struct("id", "vector")).alias("vectors")))


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best matches of each query.

    ``vectors`` has ``id`` (long) and ``vector`` (array of long). Rows where
    ``is_query`` holds are matched against all rows but their own; ties go to
    smaller ids. Rows with a null id or vector take no part, exact repeats count
    once, and short vectors are filled up with zeros. Scores are exact as long
    as they fit 64 bits.
    """
    known = vectors.where("id is not null and vector is not null")
    count, queries, width = known.agg(F.count("*"), F.count_if(is_query),
                                      F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    known = known.select("id", filled.alias("vector"))
    shards = max(1, math.ceil(count / SHARD_ROWS))
    rows = (_blocks(known, SHARD_ROWS, count)
            .select(F.col("block").alias("shard"), F.lit(False).alias("asks"), "vectors"))
    asked = (_blocks(known.where(is_query), QUERY_ROWS, queries)
             .select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))),
                     F.lit(True), "vectors"))
    found = (rows.union(asked).repartition("shard").sortWithinPartitions("shard", "asks")
             .mapInArrow(_search_shards(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embeddings_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_corpus(spark, source_dir, "embeddings").select(
        F.col("vec_id").alias("id"), scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("id") % QUERY_EVERY == 0)
