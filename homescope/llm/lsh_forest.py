"""Near-duplicate groups by word-shingle similarity, found with an LSH forest.

Every text becomes a set of word shingles with a MinHash signature. Texts with
equal sets are reduced to one first. The forest keeps the signatures in several
sorted orders, each led by another block of hashes. In each order, texts that
share the leading block form a region. A small region is compared whole; in a
crowded one the order itself decides: a text meets only its neighbours there,
those with the longest common prefix, so crowded regions are searched deeper.
Neighbours with similar signatures form cohorts.

Links are then confirmed on the full sets, tile by tile within each cohort.
Tiles that one group fills already are not compared with each other again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.common import WordHashes, likely_among, mix64, read_corpus
from homescope.llm.simhash import spanning_links
from homescope.operators.components import connected_components
from homescope.session import fresh_dir

SHINGLE_WORDS = 4
PERCENT = 80
# Two texts of similarity 0.8 share a block of 4 hashes with probability 0.41, and none of 32
# blocks with probability 5e-8.
ORDERS = 32
BLOCK = 4
HASHES = ORDERS * BLOCK
# Of 128 hashes, texts of similarity 0.8 share fewer than 79 with probability 1e-6 at most.
ALIKE_HASHES = 79
WINDOW = 512
TILE_ROWS = 256
COLUMNS = 8192
LINKS_PER_TASK = 250_000
PRINTS = ("doc_id long, text binary, digest binary, n_shingles long, keys array<long>, "
          "signature binary")

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def shingle_set(text: bytes, hashes: WordHashes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a UTF-8 text's word shingles.

    Words are runs of non-blank characters, with A-Z in lower case. A text with
    fewer than ``words`` words has one shingle, one without words none.
    """
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    ids = hashes.of(tokens)
    width = min(words, len(ids))
    count = len(ids) - width + 1
    shingles = np.full(count, width, np.uint64)
    for i in range(width):
        shingles = mix64(shingles, ids[i:i + count])
    return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash signature of a non-empty set: ``HASHES`` 32-bit minima."""
    low = np.full(HASHES, (1 << 64) - 1, np.uint64)
    for start in range(0, len(shingles), 512):
        part = shingles[start:start + 512]
        np.minimum(low, (part * FACTORS[:, None] + OFFSETS[:, None]).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def _prints(words: int):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            digests, sizes, keys, signatures = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py() or b"", hashes, words)
                sizes.append(len(shingles))
                if len(shingles):
                    minima = signature(shingles)
                    block = np.zeros(ORDERS, np.uint64)
                    for column in minima.reshape(ORDERS, BLOCK).T:
                        block = mix64(block, column.astype(np.uint64))
                    digests.append(xxhash.xxh3_128_digest(shingles))
                    keys.append(block.view(np.int64))
                    signatures.append((minima & 255).astype(np.uint8).tobytes())
                else:
                    digests.append(None)
                    keys.append(None)
                    signatures.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array(digests, pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(signatures, pa.binary())],
                names=["doc_id", "text", "digest", "n_shingles", "keys", "signature"])

    return prints


def _alike_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours of a sorted order that share a region and most hashes."""
    held_place, held_id, held_sig = None, None, None
    for batch in batches:
        place = np.stack([batch["tree"].to_numpy().astype(np.int64), batch["key"].to_numpy()], 1)
        ids = batch["set_id"].to_numpy()
        sig = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        if held_id is not None:
            place, ids, sig = (np.concatenate(x) for x in
                               ((held_place, place), (held_id, ids), (held_sig, sig)))
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        # Windows overlap by half, so each row meets at least half a window of neighbours.
        for start in range(0, max(len(ids) - WINDOW // 2, 1), WINDOW // 2):
            rows = slice(start, start + WINDOW)
            region = np.unique(place[rows], axis=0, return_inverse=True)[1].ravel()
            i, j = np.nonzero(np.triu(region[:, None] == region[None, :], 1))
            i, j = i + start, j + start
            for part in range(0, len(i), 1 << 16):
                a, b = i[part:part + (1 << 16)], j[part:part + (1 << 16)]
                alike = (sig[a] == sig[b]).sum(axis=1) >= ALIKE_HASHES
                node, root = spanning_links(a[alike] - start, b[alike] - start, WINDOW)
                left.append(ids[node + start])
                right.append(ids[root + start])
        held_place, held_id, held_sig = (x[-WINDOW // 2:] for x in (place, ids, sig))
        # Groups met in several orders link to the same smallest set, so most links coincide.
        nodes, ends = np.unique(np.concatenate(left + right), return_inverse=True)
        node, root = spanning_links(*np.split(ends, 2), len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[node]), pa.array(nodes[root])],
                                         names=["set_id", "root"])


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a task's links with the smallest node that these links reach."""
    sides = [np.empty((2, 0), np.int64)]
    sides += [np.stack([b["set_id"].to_numpy(), b["root"].to_numpy()]) for b in batches]
    nodes, ends = np.unique(np.concatenate(sides, axis=1), return_inverse=True)
    node, root = spanning_links(*ends.reshape(2, -1), len(nodes))
    tops = np.unique(root)
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes[np.append(node, tops)]), pa.array(nodes[np.append(root, tops)])],
        names=["set_id", "root"])


def linked_sets(links: DataFrame) -> DataFrame:
    """(set_id, component) of all sets in ``links`` (set_id, root), which must be stored.

    Each task first reduces its share of the links to one for each set, so a large
    group found in many places does not carry all its links through every step.
    """
    tasks = max(-(-links.count() // LINKS_PER_TASK), 1)
    edges = links.coalesce(tasks).mapInArrow(_group_links, "set_id long, root long")
    return connected_components(edges, "set_id", "root", rows_per_task=LINKS_PER_TASK)


def cohorts(sets: DataFrame) -> DataFrame:
    """(set_id, cohort) of all ``sets`` (set_id, keys, signature) with a candidate neighbour."""
    placed = sets.select("set_id", F.posexplode("keys").alias("tree", "key"))
    shared = (placed.groupBy("tree", "key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
              .checkpoint())
    crowd = (likely_among(placed, shared, ["tree", "key"]).join(shared, ["tree", "key"])
             .join(sets.select("set_id", "signature"), "set_id")
             .select("tree", "key", "signature", "set_id"))
    order = ["tree", "key", "signature", "set_id"]
    links = (crowd.repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(_alike_neighbours, "set_id long, root long").distinct().checkpoint())
    return linked_sets(links).withColumnRenamed("component", "cohort")


def similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs with 100 * intersection >= ``percent`` * union."""
    sizes = np.array([len(s) for s in left + right], np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    values, column, holders = np.unique(np.concatenate(left + right), return_inverse=True,
                                        return_counts=True)
    # A shingle of one set alone adds to no intersection.
    kept = np.flatnonzero(holders > 1)
    place = np.full(len(values), -1)
    place[kept] = np.arange(len(kept))
    column = place[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(left), len(right)))
    for start in range(0, len(kept), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sizes), COLUMNS), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held[:len(left)] @ held[len(left):].T
    union = sizes[:len(left), None] + sizes[None, len(left):] - common
    return 100 * common >= percent * union


def _confirm(words: int, percent: int):
    """Links between the probes and the members of each task, confirmed on their full sets."""

    def links(sides: tuple[list, list]) -> pa.RecordBatch:
        probes, members = sides
        node, root = np.empty(0, np.int64), np.empty(0, np.int64)
        if probes and members:
            near = similar([s for _, s in probes], [s for _, s in members], percent)
            i, j = np.nonzero(near)
            ids = np.array([n for n, _ in probes + members], np.int64)
            node, root = spanning_links(i, j + len(probes), len(ids))
            node, root = ids[node], ids[root]
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], names=["set_id", "root"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        current, sides = None, ([], [])
        for batch in batches:
            for task, probe, member, set_id, text in zip(*(batch[c] for c in (
                    "task", "probe", "member", "set_id", "text"))):
                if task != current:
                    yield links(sides)
                    current, sides = task, ([], [])
                entry = (set_id.as_py(), shingle_set(text.as_py(), hashes, words))
                for side, wanted in zip(sides, (probe, member)):
                    if wanted.as_py():
                        side.append(entry)
        yield links(sides)

    return confirm


def _compare(tasks: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(set_id, root) links found by ``tasks`` (task, set_id, probe, member)."""
    return (tasks.join(texts, "set_id").repartition("task").sortWithinPartitions("task")
            .mapInArrow(_confirm(words, percent), "set_id long, root long")
            .where("set_id != root").distinct())


def confirmed_links(members: DataFrame, texts: DataFrame, words: int = SHINGLE_WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """(set_id, root) links that join all similar sets within each cohort.

    ``members`` holds (set_id, cohort), ``texts`` (set_id, text). A cohort of up
    to ``TILE_ROWS`` sets is one tile, compared whole. In larger ones each tile
    is first compared with itself and the next. What that leaves outside the
    cohort's largest group is then compared with the whole cohort; sets inside
    it need no further link to each other.
    """
    sizes = members.groupBy("cohort").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    tiled = (members.join(sizes, "cohort")
             .withColumn("tile", F.pmod(F.xxhash64("set_id"), "tiles")))
    near = F.when(F.col("tiles") > 1, F.array("tile", F.pmod(F.col("tile") + 1, F.col("tiles")))
                  ).otherwise(F.array("tile"))
    first = tiled.select(F.explode(near).alias("at"), "cohort", "set_id").select(
        F.struct("cohort", "at", F.lit(0).cast("long").alias("probes")).alias("task"), "set_id",
        F.lit(True).alias("probe"), F.lit(True).alias("member"))
    links = _compare(first, texts, words, percent).checkpoint()

    large = tiled.where("tiles > 1")
    if large.isEmpty():
        return links
    large = (large.join(linked_sets(links), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id"))).checkpoint()
    main = (large.groupBy("cohort", "component").agg(F.count("*").alias("n"))
            .groupBy("cohort").agg(F.max_by("component", F.struct("n", "component")).alias("main")))
    outside = large.join(main, "cohort").where("component != main")
    rounds = outside.groupBy("cohort").agg(F.ceil(F.count("*") / TILE_ROWS).alias("rounds"))
    probes = (outside.join(rounds, "cohort").select(
        "cohort", "set_id", F.pmod(F.xxhash64("set_id", F.lit(1)), "rounds").alias("probes"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("at"),
        F.lit(True).alias("probe"), F.lit(False).alias("member")))
    against = large.join(rounds, "cohort").select(
        "cohort", "set_id",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1)).alias("probes"),
        F.col("tile").alias("at"), F.lit(False).alias("probe"), F.lit(True).alias("member"))
    second = probes.unionByName(against).select(
        F.struct("cohort", "at", "probes").alias("task"), "set_id", "probe", "member")
    return links.union(_compare(second, texts, words, percent).checkpoint())


def similar_document_groups(docs: DataFrame, words: int = SHINGLE_WORDS,
                            percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row per row of ``docs``.

    Two texts are linked if their sets of word shingles have a Jaccard
    similarity of ``percent`` or more. ``component_id`` is the smallest
    ``doc_id`` that links reach, the document itself included, and null only
    where no document of the group has one. ``kept`` marks the documents that
    bear the group's id. Null texts and texts without words have no shingles
    and are linked with nothing.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "corpus", "shingle_sets")
    (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
     .mapInArrow(_prints(words), PRINTS)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    prints = spark.read.parquet(path)
    sets = prints.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("set_id"), F.min("doc_id").alias("first_id"),
        F.any_value("keys").alias("keys"), F.any_value("signature").alias("signature")).checkpoint()
    members = cohorts(sets)
    texts = likely_among(prints.select(F.col("row").alias("set_id"), "text"), members, ["set_id"])
    links = confirmed_links(members, texts, words, percent)
    rooted = (sets.select("digest", "set_id", "first_id")
              .join(linked_sets(links), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "component").select("digest", "component_id")
    own = F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (prints.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def documents_similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document by shingle similarity."""
    return similar_document_groups(read_corpus(spark, source_dir, "documents"))
