"""Collocations against counts of every phrase."""

import random
import re
from collections import Counter

import pytest

from homescope.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def plain_collocations(docs, listed, min_count, max_words=5):
    counts = {}
    for _, text, lang, *_ in docs:
        f = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(max_words + 1):
                f.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1) if size)
    rows = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < min_count:
                continue
            longer = (p for p, c in f.items() if len(p) == len(phrase) + 1 and c >= a)
            if any(phrase in (p[1:], p[:-1]) for p in longer):
                continue
            score, _, left, right = min(
                (1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:listed], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(rows)


def made_up_documents(seed):
    """Texts of a few hundred words, with set phrases and frequent single words."""
    random.seed(seed)
    words = [f"w{i}" for i in range(60)] + ["É", "ß-ß", "\x1c", "a b", "the", "THE"]
    weights = [1 / (i + 1) for i in range(len(words))]
    phrases = [random.choices(words, weights, k=random.randrange(2, 8)) for _ in range(25)]
    docs = []
    for i in range(150):
        text = ""
        for _ in range(60):
            part = random.choice(phrases) if random.random() < 0.5 else random.choices(words, weights)
            text += " ".join(part) + random.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n"])
        docs.append((i, text, random.choice(["en", "en", "fr", None]), "x"))
    return docs + [(1, None, "en", None), (None, "", None, None), (2, " . ,\n", "de", None),
                   (3, "x " * 5000, "xx", None), docs[0]]


@pytest.mark.parametrize("listed, min_count", [(2000, 12), (20, 12), (3, 5)])
def test_lists_match_plain_counts(spark, listed, min_count):
    docs = made_up_documents(listed)
    found = collocations(spark.createDataFrame(docs, SCHEMA), listed, min_count).collect()
    assert sorted(map(tuple, found)) == plain_collocations(docs, listed, min_count)


def test_every_cut_of_a_phrase_counts(spark):
    """The best cut may leave a second part that only starts and ends with frequent words."""
    lines = ["v w x y z"] * 10 + ["x y z"] * 200 + ["v w"] * 50 + ["w"] * 1940 + ["x"] * 1790
    for i in range(20):
        lines += [f"g{i} h{i}"] * 10 + [f"g{i}"] * 60 + [f"h{i}"] * 60
    docs = [(i, line, "en", "x") for i, line in enumerate(lines)]
    found = collocations(spark.createDataFrame(docs, SCHEMA), 20, 10).collect()
    assert sorted(map(tuple, found)) == plain_collocations(docs, 20, 10)


def test_words_longer_than_a_block(spark):
    texts = ["a" * 300_000 + " b", "é." * 100_000 + "c d", "\x00 \x00\x00", "B " * 70_000 + "x" * 300]
    docs = [(i, text, "en", "x") for i, text in enumerate(texts * 3)]
    found = collocations(spark.createDataFrame(docs, SCHEMA), 50, 3).collect()
    assert sorted(map(tuple, found)) == plain_collocations(docs, 50, 3)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
