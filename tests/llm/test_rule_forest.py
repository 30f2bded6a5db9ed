"""Rule statistics against plain counting; the forest on made-up junk."""

import random
import re

import numpy as np

from homescope.llm import rule_forest

DOCS, LABELS = "doc_id long, text string, rules string", "doc_id long, quality int, toxic int"
WORD = r"[^\x20\x09-\x0D]+"


def plain_statistics(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def made_up_texts():
    random.seed(4)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in ("n", "ren", "tali", "söm")]
    good = [" ".join(random.choices(words, k=random.randint(60, 300))) for _ in range(400)]
    bad = [" ".join(w + random.choice(["###", "$$$", " |"]) for w in text.split())
           for text in good[:40]]
    return good, bad


def test_statistics_match_plain_counts():
    good, bad = made_up_texts()
    texts = good[:5] + bad[:5] + [
        "", " \t", "a b", "a b c a b c", "x y z\nx y z\n\n \nx y z", "a\u00a0b \x1c c\x0bd\x85", "é<>é"]
    for text in texts:
        assert rule_forest.text_statistics(text.encode())[:5] == plain_statistics(text)


def test_forest_rejects_junk_and_keeps_good_text(spark):
    good, bad = made_up_texts()
    docs = [(i, t, "clash") for i, t in enumerate(good + bad)]
    docs += [(900, None, None), (901, "", None), (902, "short text", None),
             (903, "same words again " * 50, None), (904, good[0] + " " + good[1] * 300, None)]
    labels = [(i, int(i < len(good)), None) for i in range(0, len(good + bad), 2)] + [(5, None, 0)]
    docs, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)
    rows = {r["doc_id"]: r for r in rule_forest.judge(docs, labels).collect()}
    kept = [rows[i]["kept"] for i in range(len(good + bad))]
    assert np.mean(kept[:len(good)]) > 0.97
    assert np.mean(kept[len(good):]) < 0.05
    assert [rows[i]["base_failed"] for i in range(900, 904)] == [True] * 4
    left = rule_forest.keep_passing(docs, labels)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, r in rows.items() if r["kept"]}


def test_without_labels_or_documents(spark):
    good, _ = made_up_texts()
    docs = spark.createDataFrame([(1, good[0], None), (1, good[0], None), (2, "few", None)], DOCS)
    none = spark.createDataFrame([], LABELS)
    assert sorted((r["doc_id"], r["kept"]) for r in rule_forest.judge(docs, none).collect()) == [
        (1, True), (1, True), (2, False)]
    assert rule_forest.judge(docs.limit(0), none).count() == 0
