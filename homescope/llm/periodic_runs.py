"""Periodic runs: stretches of text in which the same words come round again and again.

A run is a stretch of words with a smallest period q (words q apart are equal)
that holds at least three periods and that no neighbouring word extends. Every
run contains a pattern, put together from a few dyadic blocks and at least q
words long, that occurs again exactly q words later. So the runs are found by
internal pattern matching: a suffix array gives all occurrences of a pattern as
one range, and a wavelet tree over that array finds the next occurrence behind
the pattern. The step of this progression is the candidate period; comparing
ranks of equal blocks extends it to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.llm.common import WordHashes, mix64

MIN_WORDS = 24
MIN_REPEATS = 3
# A run of at least 24 words and three periods repeats its first 8 words one period later.
SHORT_BLOCK = 8
CHUNK_WORDS = 1 << 18
RUNS = "runs array<struct<start:long,length:long,period:long>>"


class WaveletTree:
    """Answers which value of a stretch of an array comes next from a given number on."""

    def __init__(self, values: np.ndarray):
        self.bits = max(int(len(values)).bit_length(), 1)
        self.zeros = []
        for bit in reversed(range(self.bits)):
            one = (values >> bit) & 1 == 1
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            values = np.concatenate([values[~one], values[one]])

    def _step(self, zeros: np.ndarray, low: np.ndarray, high: np.ndarray, right: np.ndarray):
        """The stretches in the right or left subtree."""
        left_low, left_high = zeros[low], zeros[high]
        return (np.where(right, zeros[-1] + low - left_low, left_low),
                np.where(right, zeros[-1] + high - left_high, left_high))

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest value >= ``bound`` at places ``low`` to ``high`` (exclusive), else -1."""
        smaller = np.zeros(len(low), np.int64)
        a, b = low, high
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            right = (bound >> bit) & 1 == 1
            smaller += np.where(right, zeros[b] - zeros[a], 0)
            a, b = self._step(zeros, a, b, right)
        found = smaller < high - low
        rank = np.where(found, smaller, 0)
        value = np.zeros(len(low), np.int64)
        a, b = low, high
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            inside = zeros[b] - zeros[a]
            right = rank >= inside
            rank = np.where(right, rank - inside, rank)
            value |= right.astype(np.int64) << bit
            a, b = self._step(zeros, a, b, right)
        return np.where(found, value, -1)


class SuffixIndex:
    """Suffix array of a number sequence whose last element is unique.

    ``ranks[k][i]`` names the 2**k elements from i on: it is the first place of
    the suffixes that start with them, and ``counts[k]`` has their number there.
    """

    def __init__(self, sequence: np.ndarray):
        size = len(sequence)
        self.ranks, self.counts = [], []
        key, width = sequence.astype(np.int64), 1
        while True:
            self.suffixes = np.argsort(key, kind="stable")
            ordered = key[self.suffixes]
            first = np.concatenate([[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1])
            number = np.diff(np.append(first, size))
            rank = np.empty(size, np.int64)
            rank[self.suffixes] = np.repeat(first, number)
            count = np.zeros(size, np.int64)
            count[first] = number
            self.ranks.append(rank)
            self.counts.append(count)
            if len(first) == size:
                break
            behind = np.zeros(size, np.int64)
            behind[:-width] = rank[width:] + 1
            key, width = rank * (size + 1) + behind, 2 * width
        self.tree = WaveletTree(self.suffixes)

    def level(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranks and counts of 2**level elements; from the last level on all are distinct."""
        level = min(level, len(self.ranks) - 1)
        return self.ranks[level], self.counts[level]

    def occurrences(self, at: np.ndarray, level: int, more: bool) -> tuple[np.ndarray, np.ndarray]:
        """Places of the suffixes that start like those ``at``, compared over 2**level elements.

        With ``more``, half as many elements behind them must be equal too.
        """
        ranks, counts = self.level(level)
        low = ranks[at]
        high = low + counts[low]
        if not more:
            return low, high
        # Suffixes that start alike are ordered by what follows.
        size, width = len(ranks), 1 << level
        next_ranks, _ = self.level(level - 1)
        follows = np.append(next_ranks, -1)
        target = follows[np.minimum(at + width, size)]

        def search(inclusive: bool) -> np.ndarray:
            a, b = low.copy(), high.copy()
            while (a < b).any():
                middle = (a + b) // 2
                value = follows[np.minimum(self.suffixes[np.minimum(middle, size - 1)] + width, size)]
                before = (value <= target if inclusive else value < target) & (a < b)
                a, b = np.where(before, middle + 1, a), np.where(before | (a >= b), b, middle)
            return a

        return search(False), search(True)

    def common(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many elements are equal in front of, and from, the places ``a`` < ``b`` on."""
        size = len(self.suffixes)
        forward, backward = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.ranks))):
            ranks, width = self.ranks[level], 1 << level
            i, j = a + forward, b + forward
            equal = (j < size) & (ranks[np.minimum(i, size - 1)] == ranks[np.minimum(j, size - 1)])
            forward += np.where(equal, width, 0)
            i, j = a - backward - width, b - backward - width
            equal = (i >= 0) & (ranks[np.maximum(i, 0)] == ranks[np.maximum(j, 0)])
            backward += np.where(equal, width, 0)
        return backward, forward


def find_runs(sequence: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (start, length, period) of all runs of a sequence whose last element is unique.

    Texts may stand one after the other if each ends in an element of its own.
    Runs have ``min_words`` (24 or more) and ``MIN_REPEATS`` periods at least.
    """
    index = SuffixIndex(sequence)
    size = len(sequence)
    starts, periods = [], []

    def probe(length: int, step: int, level: int, more: bool) -> None:
        at = np.arange(0, size - length, step)
        ranks, counts = index.level(level)
        at = at[counts[ranks[at]] > 1]
        low, high = index.occurrences(at, level, more)
        period = index.tree.successor(low, high, at + 1) - at
        found = (period > 0) & (period <= length)
        starts.append(at[found])
        periods.append(period[found])

    # Runs of periods up to 8 hold an aligned block of 8 words, as they have 24 words or more.
    probe(SHORT_BLOCK, SHORT_BLOCK, 3, False)
    block, level = SHORT_BLOCK // 2, 2
    while MIN_REPEATS * 2 * block < size and level < len(index.ranks):
        # Periods from 2 to 3 blocks, then from 3 to 4.
        probe(3 * block, block, level + 1, True)
        probe(4 * block, 2 * block, level + 2, False)
        block, level = 2 * block, level + 1
    start, period = np.concatenate(starts), np.concatenate(periods)
    backward, forward = index.common(start, start + period)
    runs = np.stack([start - backward, backward + period + forward, period], axis=1)
    return np.unique(runs[runs[:, 1] >= np.maximum(min_words, MIN_REPEATS * period)], axis=0)


def _repeating(ids: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The owners in whose sequence some 8 elements in a row come again. Others have no runs."""
    count = len(ids) - SHORT_BLOCK + 1
    if count < 2:
        return np.empty(0, owner.dtype)
    grams = owner[:count].astype(np.uint64)
    for i in range(SHORT_BLOCK):
        grams = mix64(grams, ids[i:i + count])
    grams = np.where(owner[:count] == owner[SHORT_BLOCK - 1:], grams, np.arange(count, dtype=np.uint64))
    order = np.argsort(grams)
    grams = grams[order]
    return np.unique(owner[order[1:][grams[1:] == grams[:-1]]])


def texts_runs(words: list[list[bytes]], hashes: WordHashes, min_words: int = MIN_WORDS) -> dict:
    """Text number -> its runs, for all texts that have any."""
    sizes = [len(w) for w in words]
    ids = hashes.of([w for text in words for w in text])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(words)), sizes)
    chosen = _repeating(ids, owner)
    if not len(chosen):
        return {}
    parts = [ids[ends[t] - sizes[t]:ends[t]] for t in chosen]
    numbers = np.unique(np.concatenate(parts), return_inverse=True)[1]
    # Each text ends in a number of its own.
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
    sequence = np.empty(offsets[-1], np.int64)
    last = np.zeros(offsets[-1], bool)
    last[offsets[1:] - 1] = True
    sequence[~last] = numbers + len(parts)
    sequence[last] = np.arange(len(parts))
    runs = find_runs(sequence, min_words)
    text = np.searchsorted(offsets, runs[:, 0], side="right") - 1
    runs[:, 0] -= offsets[text]
    return {int(chosen[t]): runs[text == t] for t in np.unique(text)}


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, joined by blanks, without those that a run repeats after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    return b" ".join(w for w, again in zip(words, repeated) if not again)


def _collapse_batches(min_words: int):
    def chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
        chunk, size = [], 0
        for text in texts:
            chunk.append((text.as_py() or b"").split())
            size += len(chunk[-1])
            if size >= CHUNK_WORDS:
                yield chunk
                chunk, size = [], 0
        yield chunk

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            collapsed, found = [], []
            for words in chunks(batch["text"]):
                runs = texts_runs(words, hashes, min_words)
                for number, text in enumerate(words):
                    rows = runs.get(number, np.empty((0, 3), np.int64))
                    found.append([dict(zip(("start", "length", "period"), r)) for r in rows.tolist()])
                    collapsed.append(collapse(text, rows) if len(rows) else b" ".join(text))
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, kind), pa.array(collapsed, pa.binary())],
                names=["doc_id", "runs", "collapsed"])

    return collapse_batches


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed), one row per row of ``docs``.

    Words are runs of non-blank characters, numbered from 0. ``runs`` holds the
    start, length and period of every run of ``min_words`` (24 or more) and
    three periods at least, by start and period. ``collapsed`` is the text
    without the repeated words, its other words joined by one blank. A null text
    has no words: no runs and an empty ``collapsed``.
    """
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(_collapse_batches(min_words), f"doc_id long, {RUNS}, collapsed binary")
            .withColumn("collapsed", F.col("collapsed").cast("string")))


def runs_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its most repeated run, and digests.

    The most repeated run has the greatest length in periods; the first start,
    then the shortest period, decides between equals. Its columns are null
    without runs. ``runs_sha256`` covers a line ``start,length,period`` for each
    run, ``collapsed_sha256`` the collapsed text.
    """
    # Lengths and periods are far below 2^31, so the products are exact.
    most = F.aggregate("runs", F.col("runs")[0], lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        r.start.cast("string"), F.lit(","), r.length.cast("string"), F.lit(","),
        r.period.cast("string"), F.lit("\n"))), "")
    return (collapse_runs(docs).withColumn("most", F.when(F.size("runs") > 0, most))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start",
                    "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
