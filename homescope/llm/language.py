"""Language identification with bit-sliced Bloom filters over character n-grams.

One Bloom filter per language is stored side by side: each slot of a shared
table holds one bit for every language. Looking an n-gram up combines its slots
with a bitwise and, which gives the mask of all languages that contain it. Over
a text, the bits of each language are counted and corrected for the filter's
rate of false positives; the language with the highest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.common import read_corpus

UNKNOWN = "und"
NGRAM = 3
DOCUMENTS_PER_LANGUAGE = 5_000
LEAST_SHARE = 0.01
SLOTS = 1 << 20
CHUNK = 1 << 20
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                        0x27D4EB2F165667C5], np.uint64)


def ngram_hashes(text: str, n: int = NGRAM) -> Iterator[np.ndarray]:
    """64-bit hashes of the lower-cased text's ``n``-grams, in bounded parts.

    A blank is added at either end, so that short words have n-grams too.
    """
    for at in range(0, len(text), CHUNK):
        part = f" {text[at:at + CHUNK + n - 1].lower()} "
        points = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        count = max(0, len(points) - n + 1)
        mixed = np.zeros(count, np.uint64)
        for i in range(n):
            mixed = (mixed ^ points[i:i + count]) * MULTIPLIERS[i]
            mixed ^= mixed >> np.uint64(29)
        yield mixed


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(SLOTS - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


@dataclass
class LanguageFilters:
    """``table[slot, i // 64]`` has bit ``i % 64`` set for language ``i``."""

    languages: list[str]
    table: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def build(cls, ngrams: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(ngrams)
        table = np.zeros((SLOTS, -(-len(languages) // 64)), np.uint64)
        rates = np.zeros(len(languages))
        for i, language in enumerate(languages):
            filled = np.zeros(SLOTS, bool)
            for slot in _slots(ngrams[language]):
                filled[slot] = True
            table[filled, i // 64] |= np.uint64(1 << i % 64)
            rates[i] = filled.mean() ** 2
        return cls(languages, table, rates)

    def shares(self, text: str) -> np.ndarray:
        """Share of the text's n-grams that each language contains, corrected."""
        found, total = np.zeros(len(self.languages)), 0
        for hashes in ngram_hashes(text):
            first, second = _slots(hashes)
            masks = self.table[first] & self.table[second]
            total += len(hashes)
            for i in range(len(self.languages)):
                bit = np.uint64(1 << i % 64)
                found[i] += np.count_nonzero(masks[:, i // 64] & bit)
        return np.clip((found / max(total, 1) - self.false_positives)
                       / (1 - self.false_positives), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Best language and its corrected share; ties go to the first by name."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        shares = self.shares(text)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _document_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, ngram, docs): in how many of the batch's documents each n-gram occurs."""
    for batch in batches:
        seen: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            hashes = np.concatenate([np.empty(0, np.uint64), *ngram_hashes(text)])
            seen.setdefault(lang, []).append(np.unique(hashes))
        for lang, hashes in seen.items():
            ngrams, docs = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(ngrams), pa.string()), pa.array(ngrams.view(np.int64)),
                 pa.array(docs, pa.int64())], names=["lang", "ngram", "docs"])


def fit_languages(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageFilters:
    """Filters from about ``per_language`` documents of each non-null ``lang``.

    The documents are chosen by a hash of their id. An n-gram enters a
    language's filter if at least ``LEAST_SHARE`` of its documents contain it,
    which also bounds what the driver gathers.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.build({})
    chance = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                            for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = known.where(draw < chance[F.col("lang")])
    drawn = {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()}
    least = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                           for x in (lang, LEAST_SHARE * drawn.get(lang, 0))))
    frequent = (sample.select("lang", "text")
                .mapInArrow(_document_ngrams, "lang string, ngram long, docs long")
                .groupBy("lang", "ngram").agg(F.sum("docs").alias("docs"))
                .where(F.col("docs") >= least[F.col("lang")])
                .select("lang", "ngram").toPandas())
    ngrams = {lang: rows["ngram"].to_numpy().view(np.uint64)
              for lang, rows in frequent.groupby("lang")}
    return LanguageFilters.build({lang: ngrams.get(lang, np.empty(0, np.uint64)) for lang in drawn})


def language(text: Column, filters: LanguageFilters) -> Column:
    """Struct of ``lang_pred`` and ``score`` for each text."""

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [filters.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()),
             pa.array([x[1] for x in found], pa.float64())], names=["lang_pred", "score"])

    return identify(text)


def identify_languages(docs: DataFrame, train: Column) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, learned from the rows where ``train`` holds.

    Texts that are null or have no letter get ``und`` and the score 0, as does
    everything if there is nothing to learn from.
    """
    filters = fit_languages(docs.where(train))
    return (docs.select("doc_id", language(F.col("text"), filters).alias("found"))
            .select("doc_id", "found.*"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no language model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def documents_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_corpus(spark, source_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, ~held_out(F.col("doc_id")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
