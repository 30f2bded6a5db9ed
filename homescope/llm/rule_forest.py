"""Quality rules: word statistics judged by fixed limits and an isolation forest.

Every text gets the statistics that hand-written quality rules look at. Texts
with too few words, or mostly repeated ones, fail outright. For the others, one
isolation forest for each family of rules (spelling and symbols, repetition,
emphasis) measures how few random splits set a document's statistics apart.
Documents isolated sooner than a family's threshold are rejected. Thresholds are
those that best separate good from bad documents among labelled rows; a family
that does not help there has no say.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.llm.common import LABELLED_ROWS, best_threshold, labelled_documents, read_corpus

BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_lines", "n_capitals", "n_exclamations")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FAMILIES = ((0, 1), (2, 3), (4, 5))
TREES = 100
TREE_ROWS = 256
SEED = 7


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    if len(times) == len(windows):
        return 0
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered[i:i + 3] = b"\1\1\1"
    return covered.count(1)


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for a UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text.translate(None, BLANKS).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(text) - len(text.translate(None, CAPITALS)),
        text.count(b"!"),
    )


def features(stats: np.ndarray) -> np.ndarray:
    """Ratios that do not depend on a document's length, one row per document.

    ``FAMILIES`` groups these columns.
    """
    words, chars, symbols, dup_lines, repeats, lines, capitals, exclamations = stats.T.astype(float)
    words, chars, lines = (np.maximum(x, 1) for x in (words, chars, lines))
    return np.column_stack([chars / words, symbols / words, dup_lines / lines, repeats / words,
                            capitals / chars, exclamations / words])


def mean_path(rows: np.ndarray | int) -> np.ndarray:
    """Mean depth at which a random binary tree isolates one of ``rows`` values."""
    n = np.maximum(np.asarray(rows, float), 2)
    depth = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(np.asarray(rows) > 1, np.where(np.asarray(rows) == 2, 1.0, depth), 0.0)


@dataclass
class Forest:
    """Trees as arrays over (tree, node); the children of node i are 2i+1 and 2i+2."""

    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray
    rows: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly of each row of ``x``: near 1 if isolated at once, 0.5 if typical."""
        total = np.zeros(len(x))
        every = np.arange(len(x))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth):
            node = np.zeros(len(x), np.int64)
            while True:
                inner = feature[node] >= 0
                if not inner.any():
                    break
                right = x[every, feature[node]] >= cut[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return 2.0 ** (-total / len(self.depth) / max(float(mean_path(self.rows)), 1.0))


def fit_forest(x: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS,
               seed: int = SEED) -> Forest:
    """An isolation forest; each tree splits its own draw of ``tree_rows`` rows at random."""
    random = np.random.default_rng(seed)
    tree_rows = min(tree_rows, len(x))
    height = max(1, int(np.ceil(np.log2(max(tree_rows, 2)))))
    nodes = 2 ** (height + 1) - 1
    feature = np.full((trees, nodes), -1)
    cut, depth = np.zeros((trees, nodes)), np.zeros((trees, nodes))

    def split(tree: int, node: int, rows: np.ndarray, level: int) -> None:
        spread = np.flatnonzero(rows.max(axis=0) > rows.min(axis=0)) if len(rows) > 1 else []
        if level == height or not len(spread):
            depth[tree, node] = level + mean_path(len(rows))
            return
        chosen = random.choice(spread)
        values = rows[:, chosen]
        at = random.uniform(values.min(), values.max())
        right = values >= at
        if right.all():
            at, right = values.max(), values == values.max()
        feature[tree, node], cut[tree, node] = chosen, at
        split(tree, 2 * node + 1, rows[~right], level + 1)
        split(tree, 2 * node + 2, rows[right], level + 1)

    for tree in range(trees):
        split(tree, 0, x[random.choice(len(x), tree_rows, replace=False)], 0)
    return Forest(feature, cut, depth, tree_rows)


@dataclass
class RuleModel:
    """(feature columns, forest, threshold) of each family that has a say."""

    families: list[tuple[tuple[int, ...], Forest, float]]

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """Largest ratio of a family's score to its threshold; rows from 1 on are rejected."""
        ratios = [forest.score(x[:, columns]) / threshold
                  for columns, forest, threshold in self.families]
        return np.max([np.zeros(len(x)), *ratios], axis=0)


def fit_families(x: np.ndarray, bad: np.ndarray) -> RuleModel:
    """A forest for each family; each threshold is set on the rows that are still kept."""
    families, kept = [], np.ones(len(x), bool)
    for columns in FAMILIES if len(x) else ():
        forest = fit_forest(x[:, columns])
        score = forest.score(x[:, columns])
        threshold = best_threshold(score[kept], bad[kept])
        if np.isfinite(threshold):
            families.append((columns, forest, threshold))
            kept &= score < threshold
    return RuleModel(families)


def measured(text: Column, model: RuleModel = RuleModel([])) -> Column:
    """Struct of the text's ``STATISTICS`` and its ``anomaly``; a null text counts as empty."""

    @F.arrow_udf(", ".join([*(f"{name} long" for name in STATISTICS), "anomaly double"]))
    def measure(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(t.as_py() or b"") for t in texts], np.int64)
        rows = rows.reshape(-1, len(STATISTICS))
        columns = [*rows.T, model.anomaly(features(rows))]
        return pa.StructArray.from_arrays(list(map(pa.array, columns)),
                                          names=[*STATISTICS, "anomaly"])

    return measure(text.cast("binary"))


def base_failed(rules: Column) -> Column:
    """Too few words, or too many of them in repeated 3-word windows."""
    return ((rules["n_words"] < MIN_WORDS)
            | (100 * rules["n_repeat_words"] > MAX_REPEAT_PERCENT * rules["n_words"]))


def fit_rules(docs: DataFrame, labels: DataFrame,
              labelled_rows: int = LABELLED_ROWS) -> RuleModel:
    """Forests and thresholds from at most ``labelled_rows`` labelled documents.

    Without labelled documents that pass the fixed limits, only those limits count.
    """
    sample = (labelled_documents(docs, labels, labelled_rows)
              .select("doc_id", "quality", measured(F.col("text")).alias("rules"))
              .select("doc_id", "quality", "rules.*", base_failed(F.col("rules")).alias("failed"))
              .toPandas().sort_values(["doc_id", *STATISTICS]))
    # Filtering here and not in Spark, which would measure all documents before the join.
    sample = sample[~sample["failed"].astype(bool)]
    x = features(sample[list(STATISTICS)].to_numpy(np.int64))
    return fit_families(x, sample["quality"].to_numpy() == 0)


def passes(rules: Column) -> Column:
    return ~base_failed(rules) & (rules["anomaly"] < 1)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of each row of ``docs``: doc_id, the statistics,
    ``anomaly``, ``base_failed`` and ``kept``.

    Null, empty and blank texts have no words and fail. Repeated rows each get
    their verdict.
    """
    rules = measured(F.col("text"), fit_rules(docs, labels))
    return (docs.select("doc_id", rules.alias("rules"))
            .select("doc_id", "rules.*", base_failed(F.col("rules")).alias("base_failed"),
                    passes(F.col("rules")).alias("kept")))


def keep_passing(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    return docs.where(passes(measured(F.col("text"), fit_rules(docs, labels))))


def documents_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    return judge(read_corpus(spark, source_dir, "documents"),
                 read_corpus(spark, source_dir, "labels")).select(
        "doc_id", *STATISTICS[:5], "base_failed", "kept", "anomaly")
