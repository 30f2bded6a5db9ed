"""Importance weights on made-up junk, and the exact size of the drawn sample."""

import random

import numpy as np

from homescope.llm import importance
from tests.llm.test_rule_forest import LABELS, made_up_texts

DOCS = "doc_id long, text string, kept string"


def test_good_text_is_sampled_and_junk_is_not(spark):
    good, bad = made_up_texts()
    texts = good + bad
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, None), (901, "", None),
                                                         (902, "ab", None), (903, good[0] * 500, None)]
    labels = [(i, int(i < len(good)), None) for i in range(0, len(texts), 2)]
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)
    found = {r["doc_id"]: r for r in importance.rate(docs, labels).collect()}
    kept = [found[i]["kept"] for i in range(len(texts))]
    assert np.mean(kept[:len(good)]) > 0.97 and np.mean(kept[len(good):]) < 0.05
    assert {found[i]["log_weight"] for i in (900, 901, 902)} == {0.0}
    left = importance.keep_sampled(docs, labels)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, r in found.items() if r["kept"]}


def test_without_labels_everything_is_sampled(spark):
    docs = spark.createDataFrame([(1, "a text", None), (1, "a text", None)], DOCS)
    none = spark.createDataFrame([], LABELS)
    assert importance.rate(docs, none).where("kept").count() == 2
    assert importance.rate(docs.limit(0), none).count() == 0


def test_kth_largest_is_exact(spark):
    random.seed(10)
    values = [random.gauss(0, 10 ** random.randint(-6, 6)) for _ in range(3000)] + [2.5] * 500 + [None]
    column = spark.createDataFrame([(v,) for v in values], "v double").cache()
    ordered = sorted((v for v in values if v is not None), reverse=True)
    for k in (1, 2, 700, 1500, 1800, 3499):
        assert importance.kth_largest(column, k) == ordered[k - 1]
    assert importance.kth_largest(column, 3500) == float("-inf")
    assert importance.kth_largest(column, 0) == float("inf")
