"""Licence scan: passages compared to licence templates by their word bigrams.

Every sentence, line, paragraph and whole text is a passage. So is every run of
as many words as a template has that starts with one of its bigrams: it finds
notices inside longer sentences, and those wrapped over the lines of a comment.
Texts are
normalised to lower-case words without punctuation. The Dice coefficient of two
bigram sets is twice the shared bigrams over the sum of both sizes, so a
template can only reach the least score if its size is close to the passage's;
others are not compared.

A passage that reaches the least score must hold one of a few words of the
template (``anchor_words``). Texts without any such word are set aside first,
which loses no match.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.common import read_corpus
from homescope.llm.licence_templates import LICENCE_TEMPLATES

LEAST_SCORE = 0.8
PUNCTUATION = r"[^\p{L}\p{N}]+"
# Words too frequent in any English text to tell a licence by.
FREQUENT = {"a", "and", "any", "be", "by", "can", "for", "free", "in", "is", "it", "of", "or", "that",
            "the", "this", "to", "under", "use", "with", "work", "you"}
WORD = r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"
PARAGRAPHS, LINES, SENTENCES = r"\n\s*\n", r"\n", r"(?<=[.!?])\s+"


def normalised_words(text: str) -> list[str]:
    """Lower-case words of a template, split as ``word_bigrams`` splits passages."""
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def template_bigrams(text: str) -> set[tuple[str, str]]:
    words = normalised_words(text)
    return set(zip(words, words[1:]))


def anchor_words(templates: Sequence[tuple[str, str]], least: float) -> list[str]:
    """Words of which every passage that scores ``least`` with a template holds one.

    Such a passage shares at least ``least / (2 - least)`` of the template's
    bigrams. So the words need only cover all but fewer than that many. Long
    words come first and frequent ones last, as few other texts should hold them.
    """
    anchors: set[str] = set()
    for _, text in templates:
        bigrams = template_bigrams(text)
        shared = math.ceil(least / (2 - least) * len(bigrams) - 1e-9)
        for word in sorted({w for b in bigrams for w in b}, key=lambda w: (w in FREQUENT, -len(w), w)):
            if sum(anchors.isdisjoint(b) for b in bigrams) < shared:
                break
            anchors.add(word)
    return sorted(anchors)


def word_bigrams(text: Column) -> Column:
    """Pairs of neighbouring normalised words in order, as ``"first second"``."""
    words = F.split(F.trim(F.lower(F.regexp_replace(text, PUNCTUATION, " "))), " ")
    pairs = F.size(words) - 1
    return F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs),
                      lambda a, b: F.concat(a, F.lit(" "), b))


def matching_windows(docs: DataFrame, templates: Sequence[tuple[str, str]], least: float) -> DataFrame:
    """(doc_id, licence, score, passage, at) of the best run of words for each template.

    A run is compared only if it holds enough bigrams of the template to reach
    ``least``, which the places of these bigrams in the text tell. The generators
    keep Spark from computing a column again for each use.
    """
    known = F.array(*(F.struct(
        F.lit(name).alias("licence"), F.array(*(F.lit(" ".join(b)) for b in sorted(bigrams))).alias("bigrams"),
        F.lit(math.ceil(least / (2 - least) * len(bigrams) - 1e-9)).alias("needed"),
        F.lit(len(normalised_words(text)) - 1).alias("length"))
        for name, text in templates for bigrams in [template_bigrams(text)]))
    every = sorted({" ".join(b) for _, text in templates for b in template_bigrams(text)})

    def with_places(t: Column) -> Column:
        return F.struct(*(t[c].alias(c) for c in ("licence", "bigrams", "needed", "length")), F.filter(
            "hits", lambda hit: F.array_contains(t["bigrams"], hit["pair"])).alias("places"))

    def close_together(hit: Column, i: Column) -> Column:
        return F.get("places", i + F.col("needed") - 1)["at"] < hit["at"] + F.col("length")

    def scored(hit: Column) -> Column:
        window = F.slice("pairs", hit["at"] + 1, F.col("length"))
        shared = F.size(F.array_intersect(window, "bigrams"))
        return F.struct((2 * shared / (F.size(F.array_distinct(window)) + F.size("bigrams"))).alias("score"),
                        (-hit["at"]).alias("before"))

    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1 - F.col("before"), F.col("length") + 1)
    return (docs.select("doc_id", "text", F.explode_outer(F.array(word_bigrams(F.col("text")))).alias("pairs"))
            .select("*", F.explode_outer(F.array(F.filter(
                F.transform("pairs", lambda pair, i: F.struct(i.alias("at"), pair.alias("pair"))),
                lambda hit: hit["pair"].isin(every)))).alias("hits"))
            .select("doc_id", "text", "pairs", F.inline_outer(F.filter(
                F.transform(known, with_places), lambda t: F.size(t["places"]) >= t["needed"])))
            .select("doc_id", "text", "licence", "length", F.inline_outer(F.array(F.array_max(
                F.transform(F.filter("places", close_together), scored)))))
            .where(F.col("score") >= least)
            .select("doc_id", "text", "licence", "score",
                    F.regexp_replace(F.array_join(words, ""), r"\s[^\p{L}\p{N}]*$", "").alias("passage"))
            .withColumn("at", F.position("passage", "text")).drop("text"))


def scan_licences(docs: DataFrame, templates: Sequence[tuple[str, str]] = LICENCE_TEMPLATES,
                  least: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, licence, score, passage) of each licence found in a document.

    One notice names one licence: of passages that overlap, only those of the
    best-scoring licence count. A licence is reported once per document, with the
    passage that scores best. Ties go to whole sentences, lines, paragraphs and
    texts, then to the longer passage, then to the last in order of characters.
    Null, empty and licence-free texts give no row. ``score`` is the Dice
    coefficient, at least ``least``.
    """
    words = "|".join(map(re.escape, anchor_words(templates, least)))
    anchors = rf"(?:^|[^\p{{L}}\p{{N}}])(?:{words})"
    known = F.array(*(F.struct(
        F.lit(name).alias("licence"),
        F.array(*(F.lit(" ".join(b)) for b in sorted(template_bigrams(text)))).alias("bigrams"))
        for name, text in templates))
    text = F.col("text")
    passages = F.concat(
        F.array(text), F.split(text, PARAGRAPHS), F.split(text, LINES),
        F.flatten(F.transform(F.split(text, LINES), lambda line: F.split(line, SENTENCES))))
    anchored = docs.where(F.lower("text").rlike(anchors))
    candidates = (anchored.select("doc_id", "text", F.explode(F.array_distinct(passages)).alias("passage"))
                  .where(F.lower("passage").rlike(anchors))
                  .select("doc_id", "passage", F.position("passage", "text").alias("at"), F.array_distinct(word_bigrams(F.col("passage"))).alias("found")))
    size, ratio = F.size("found"), least / (2 - least)

    def close_in_size(t: Column) -> Column:
        return F.size(t["bigrams"]).between(F.ceil(size * ratio - 1e-9), F.floor(size / ratio + 1e-9))

    def dice(t: Column) -> Column:
        shared = F.size(F.array_intersect("found", t["bigrams"]))
        return F.struct(t["licence"].alias("licence"),
                        (2 * shared / (size + F.size(t["bigrams"]))).alias("score"))

    matches = (candidates
               .select("doc_id", "passage", "at",
                       F.inline(F.transform(F.filter(known, close_in_size), dice)))
               .where(F.col("score") >= least).withColumn("whole", F.lit(True))
               .union(matching_windows(anchored, templates, least).withColumn("whole", F.lit(False))
                      .select("doc_id", "passage", "at", "licence", "score", "whole"))
               .withColumn("size", F.length("passage")))

    def free(kept: Column, match: Column) -> Column:
        return ~F.exists(kept, lambda k: (k["licence"] != match["licence"])
                         & (k["at"] < match["at"] + match["size"]) & (match["at"] < k["at"] + k["size"]))

    best = F.sort_array(F.collect_set(F.struct("score", "whole", "size", "passage", "licence", "at")), False)
    notices = F.aggregate("matches", F.slice("matches", 1, 0), lambda kept, match: F.when(
        free(kept, match), F.concat(kept, F.array(match))).otherwise(kept))
    return (matches.groupBy("doc_id").agg(best.alias("matches"))
            .select("doc_id", F.inline(notices)).groupBy("doc_id", "licence")
            .agg(F.max("score").alias("score"),
                 F.max_by("passage", F.struct("score", "whole", "size", "passage")).alias("passage")))


def documents_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences found in all documents."""
    return scan_licences(read_corpus(spark, source_dir, "documents"))
