"""Collocations: phrases whose words stand together far more often than by chance.

Phrases are grown word by word, best first, by branch and bound. A phrase with
first word v scores at most 1000 * n / f(v), whatever follows, so its counts
bound all that can grow from it. Each pass over the texts grows only those
phrases whose bound reaches the lowest score that still makes a language's list;
with better phrases known, that score rises. The search ends when no phrase is
left to grow, so the last place of every list, ties included, is settled.

A phrase is written as the 64-bit hashes of its words, one after the other.
Filters of fixed size tell the tasks which phrases to grow. A filter may let
other phrases pass, but never holds one back, so all counts are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homescope.llm.common import FILTER_BITS, mix64, read_corpus
from homescope.session import shared_root

MAX_WORDS = 5
MIN_COUNT = 100
LISTED = 2000
WORD_BYTES = 8
CHUNK_BYTES = 1 << 22
BLOCK_BYTES = 1 << 17
LONG_WORD = 256
BREAK, BLANK = b". "
# A-Z in lower case, one sign for the end of a piece and one for a blank.
SIGNS = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\n\x0b\x0c\r\t",
                        bytes(range(97, 123)) + b"." * 10 + b" ")
COUNTS = ("lang string, phrase binary, n long, before_low long, before_high long, "
          "after_low long, after_high long")


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(BLOCK_BYTES, base, np.uint64)), dtype=np.uint64)


BASE = 0x9E3779B97F4A7C15
POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))
WEIGHTS = mix64(np.arange(1, 257, dtype=np.uint64), np.uint64(BASE))


def _hash_block(signs: bytes) -> np.ndarray:
    """Hashes of a block's words: polynomials of their bytes, taken from running sums."""
    codes = np.frombuffer(signs, np.uint8)
    ends = codes == BREAK
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = ~(ends | (codes == BLANK))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    powers = POWERS if len(codes) <= len(POWERS) else np.resize(POWERS, len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(WEIGHTS[codes] * powers[:len(codes)], out=sums[1:])
    words = (sums[last] - sums[first]) * INVERSES[first]
    for i in np.flatnonzero(last - first > LONG_WORD):
        words[i] = xxhash.xxh64_intdigest(signs[first[i]:last[i]])
    ends[first] = True
    found = codes[ends] != BREAK
    hashes = np.zeros(len(found), np.uint64)
    hashes[found] = words
    return hashes


def hash_words(signs: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text translated by ``SIGNS``, and 0 wherever a piece ends."""
    blocks, start = [], 0
    while start < len(signs):
        end = start + BLOCK_BYTES
        if end < len(signs):
            # A block ends with a word; one that holds no end is a single long word.
            end = max(signs.rfind(b" ", start, end), signs.rfind(b".", start, end)) + 1
            if not end:
                end = min(at if at >= 0 else len(signs)
                          for at in (signs.find(sign, start) for sign in (b" ", b".")))
        blocks.append(_hash_block(signs[start:end]))
        start = end
    return np.concatenate([*blocks, np.zeros(1, np.uint64)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, many texts translated by ``SIGNS``), a bounded number at a time."""
    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            signs = text.as_py().translate(SIGNS)
            held.setdefault(lang, []).append(signs)
            size += len(signs)
            if size >= CHUNK_BYTES:
                yield from ((lang, b" . ".join(texts)) for lang, texts in held.items())
                held, size = {}, 0
    yield from ((lang, b" . ".join(texts)) for lang, texts in held.items())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and of all words together as the empty phrase."""
    for lang, signs in _chunks(batches):
        counts = Counter(signs.replace(b".", b" ").split(b" "))
        del counts[b""]
        phrases = hash_words(b" ".join(counts))[:-1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(counts) + 1), pa.string()),
             pa.array([*(p.tobytes() for p in phrases), b""], pa.binary()), pa.array([*counts, b""], pa.binary()),
             pa.array([*counts.values(), counts.total()], pa.int64())],
            names=["lang", "phrase", "word", "n"])


def _seed(lang: str) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(lang.encode())], np.uint64)


def _slots(state: np.ndarray) -> np.ndarray:
    return (state >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _filter_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = []
        for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist()):
            state = _seed(lang)
            for word in np.frombuffer(phrase, np.uint64):
                state = mix64(state, word)
            slots.append(_slots(state)[0])
        slots = np.array(slots, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots >> 5), pa.array(np.int64(1) << (slots & 31))], names=["place", "bits"])


def phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A filter of ``2 ** FILTER_BITS`` places that lets all ``phrases`` (lang, phrase) pass.

    At most ``2 ** FILTER_BITS / 32`` rows reach the driver, however many phrases there are.
    """
    rows = (phrases.select("lang", "phrase").mapInArrow(_filter_words, "place long, bits long")
            .groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def _passes(bits: np.ndarray, state: np.ndarray) -> np.ndarray:
    slots = _slots(state)
    return (bits[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1 == 1


def _count_phrases(lengths: list[int], grown_words: int, heads: np.ndarray, parts: np.ndarray,
                   part_words: int, beside: bool):
    """Counts phrases of the given lengths that are in ``heads`` without their last ``grown_words``.

    All ``part_words`` neighbouring words in them must be in ``parts``. With
    ``beside``, the lowest and highest hash of the words next to the phrase come
    along (0: none).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, signs in _chunks(batches):
            ids, seed = hash_words(signs), _seed(lang)
            state, whole = mix64(seed, ids), ids != 0
            for i in range(1, part_words):
                state, whole = mix64(state[:-1], ids[i:]), whole[:-1] & whole[1:]
            whole[whole] = _passes(parts, state[whole])
            for length in lengths:
                usable = whole
                for _ in range(length - part_words):
                    usable = usable[:-1] & whole[len(whole) - len(usable) + 1:]
                at = np.flatnonzero(usable)
                state = np.repeat(seed, len(at))
                for i in range(length):
                    state = mix64(state, ids[at + i])
                    if i + 1 == length - grown_words:
                        kept = _passes(heads, state)
                        at, state = at[kept], state[kept]
                if len(at):
                    yield _counted(lang, ids, at, state, length, beside)

    return count


def _counted(lang: str, ids: np.ndarray, at: np.ndarray, state: np.ndarray, length: int,
             beside: bool) -> pa.RecordBatch:
    """One row per phrase for its occurrences ``at``, which have the hashes ``state``."""
    at = at[np.argsort(state)]
    phrases = ids[at[:, None] + np.arange(length)]
    first = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(axis=1)))
    sides = [np.where(at > 0, ids[at - 1], 0).view(np.int64), ids[at + length].view(np.int64)]
    ends = [f.reduceat(s, first) if beside else np.zeros(len(first), np.int64)
            for s in sides for f in (np.minimum, np.maximum)]
    packed = pa.Array.from_buffers(pa.binary(WORD_BYTES * length), len(first),
                                   [None, pa.py_buffer(phrases[first].tobytes())])
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(first), pa.string()), packed.cast(pa.binary()),
         pa.array(np.diff(np.append(first, len(at)))), *map(pa.array, ends)],
        names=["lang", "phrase", "n", "before_low", "before_high", "after_low", "after_high"])


def _part(start: int | str, words: int | str) -> Column:
    """``words`` words of the phrase from number ``start`` on."""
    return F.expr(f"substring(phrase, {WORD_BYTES} * ({start}) + 1, {WORD_BYTES} * ({words}))")


def _ratio(a: str, n: str, l: str, r: str) -> Column:
    """floor(1000 * a * n / (l * r)) in exact decimals."""
    return F.expr(f"(cast(1000 * {a} as decimal(19,0)) * cast({n} as decimal(19,0))) div "
                  f"(cast({l} as decimal(19,0)) * cast({r} as decimal(19,0)))")


def _scored(phrases: DataFrame, length: int, known: DataFrame) -> DataFrame:
    """``phrases`` with the lowest-scoring cut: counts ``l`` and ``r``, ``n`` and ``score``."""
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(length - 1))))
    for name, part in (("l", _part(0, "k")), ("r", _part("k", f"{length} - k")),
                       ("n", F.lit(b""))):
        counts = known.select("lang", F.col("phrase").alias("part"), F.col("n").alias(name))
        cuts = cuts.withColumn("part", part).join(counts, ["lang", "part"]).drop("part")
    cuts = cuts.withColumn("score", _ratio("a", "n", "l", "r"))
    return (cuts.groupBy("lang", "phrase", "a", "inside")
            .agg(F.min(F.struct("score", "k", "l", "r", "n")).alias("cut"))
            .select("lang", "phrase", "a", "inside", "cut.l", "cut.r", "cut.n", "cut.score"))


def _lowest_listed(scored: DataFrame, listed: int) -> DataFrame:
    """(lang, floor): the score of the last place of each full list."""
    best = Window.partitionBy("lang").orderBy(F.col("score").desc())
    return (scored.where("not inside").withColumn("place", F.row_number().over(best))
            .where(F.col("place") <= listed).groupBy("lang")
            .agg(F.count("*").alias("places"), F.min("score").alias("floor"))
            .where(F.col("places") == listed).select("lang", "floor"))


def collocations(docs: DataFrame, listed: int = LISTED, min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``listed`` best phrases.

    Texts are split into pieces at ``.,;:!?`` and line ends, pieces into words at
    blanks, with A-Z in lower case; phrases have 2 to ``max_words`` words of one
    piece. ``n`` is the language's number of words, ``a`` the phrase's number of
    occurrences, ``min_count`` at least. The phrase is cut in two where
    floor(1000 * a * n / (l * r)) is lowest, ``l`` and ``r`` being the counts of
    both parts; that is its score. A phrase that only occurs inside a longer one
    (of up to ``max_words`` words) gives way to it. Equal scores go by ``a``, then
    by the phrase. A null ``lang`` counts as ``und``; null texts hold no words.
    """
    shared_root(docs.sparkSession)
    texts = docs.where("text is not null").select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.col("text").cast("binary").alias("text"))
    words = (texts.mapInArrow(_count_words, "lang string, phrase binary, word binary, n long")
             .groupBy("lang", "phrase", "word").agg(F.sum("n").alias("n"))
             .where((F.col("n") >= min_count) | (F.length("phrase") == 0)).checkpoint())
    known = words.select("lang", "phrase", "n")
    frontier = known.where(F.length("phrase") > 0)
    parts, part_words = phrase_filter(frontier), 1

    def count(lengths: list[int], grown_words: int, heads: DataFrame, beside: bool = True) -> DataFrame:
        counter = _count_phrases(lengths, grown_words, phrase_filter(heads), parts, part_words, beside)
        same = [(F.min(f"{side}_low") == F.max(f"{side}_high")) & (F.min(f"{side}_low") != 0)
                for side in ("before", "after")]
        inside = same[0] | same[1] if lengths[-1] < max_words else F.lit(False)
        return (texts.mapInArrow(counter, COUNTS).groupBy("lang", "phrase")
                .agg(F.sum("n").alias("a"), inside.alias("inside"))
                .where(F.col("a") >= min_count).checkpoint())

    scored = None
    for length in range(2, max_words + 1):
        if length == 2:
            # Pairs are many; only the frequent ones are looked at again with their neighbours.
            pairs = count([2], 1, frontier, beside=False)
            parts, part_words = phrase_filter(pairs), 2
            grown = count([2], 0, pairs)
        else:
            grown = count([length], 1, frontier)
        if scored is not None and grown.isEmpty():
            break
        known = known.union(grown.select("lang", "phrase", "a"))
        # The second part may start with a word from which nothing was grown; all pairs are known.
        lengths = list(range(3, length))
        if lengths:
            tails = grown.select("lang", F.explode(F.array(*(
                _part(length - words, words) for words in lengths))).alias("phrase")).distinct()
            missing = tails.join(known, ["lang", "phrase"], "left_anti").checkpoint()
            if not missing.isEmpty():
                counted = count(lengths, 0, missing, beside=False).select("lang", "phrase", "a")
                known = known.union(counted.join(known, ["lang", "phrase"], "left_anti")).checkpoint()
        found = _scored(grown, length, known)
        scored = (found if scored is None else scored.union(found)).checkpoint()
        floors = _lowest_listed(scored, listed)
        first = known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("f"))
        total = known.where(F.length("phrase") == 0).select("lang", F.col("n").alias("total"))
        frontier = (grown.withColumn("first", _part(0, 1)).join(first, ["lang", "first"])
                    .join(total, "lang").join(floors, "lang", "left")
                    .where(F.col("floor").isNull()
                           | (_ratio("1L", "total", "f", "1") >= F.col("floor")))
                    .select("lang", "phrase"))

    best = (scored.where("not inside").join(_lowest_listed(scored, listed), "lang", "left")
            .where(F.col("floor").isNull() | (F.col("score") >= F.col("floor"))))
    spelt = (best.withColumn("place", F.explode(F.sequence(
        F.lit(0), (F.length("phrase") / WORD_BYTES).cast("int") - 1)))
        .select("lang", "phrase", "place", _part("place", 1).alias("part"))
        .join(words.select("lang", F.col("phrase").alias("part"), F.col("word").cast("string")),
              ["lang", "part"])
        .groupBy("lang", "phrase").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("lang", "phrase", F.array_join("words.word", " ").alias("text")))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return (best.join(spelt, ["lang", "phrase"]).drop("phrase").withColumnRenamed("text", "phrase")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))


def documents_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best collocations of each language of the corpus."""
    return collocations(read_corpus(spark, source_dir, "documents"))
