"""Near-duplicate groups by shingle similarity against a comparison of all pairs."""

import random
import re

import pytest

from homescope.llm import lsh_forest

SCHEMA = "doc_id long, text string, component_id string"


def plain_set(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_groups(docs):
    sets = [plain_set(text) for _, text, *_ in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [[d[0] for d, h in zip(docs, group) if h == g and d[0] is not None] for g in group]
    firsts = [min(i, default=None) for i in ids]
    return sorted(((d[0], len(s), first, d[0] is not None and d[0] == first)
                   for d, s, first in zip(docs, sets, firsts)), key=str)


def made_up_documents():
    """Texts with copies that differ in one word to a quarter of the words."""
    random.seed(4)
    words = [f"w{i}" for i in range(400)] + ["É", "a b", " "]
    texts = ["", None, " \n\t", "one two", "ONE\ttwo", "x " * 50_000]
    for _ in range(60):
        base = random.choices(words, k=random.choice([3, 30, 90, 600]))
        texts.append(" ".join(base))
        for _ in range(random.choice([0, 1, 1, 12])):
            copy = list(base)
            for _ in range(random.randrange(1 + len(base) // 12)):
                copy[random.randrange(len(copy))] = random.choice(words)
            texts.append(" ".join(copy))
    return ([(i, text, None) for i, text in enumerate(texts)]
            + [(None, texts[6], "no id"), (8, texts[8], None), (9, "another text here", None)])


@pytest.mark.parametrize("tile_rows", [lsh_forest.TILE_ROWS, 4])
def test_groups_match_comparison_of_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(lsh_forest, "TILE_ROWS", tile_rows)
    docs = made_up_documents()
    found = lsh_forest.similar_document_groups(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == plain_groups(docs)


def test_similarity_at_the_limit():
    """Eight common shingles of ten are enough, 79 of 100 are not."""
    import numpy as np
    sets = [np.arange(a, b, dtype=np.uint64) for a, b in ((0, 9), (1, 10), (0, 90), (11, 100))]
    near = lsh_forest.similar(sets, sets, 80)
    assert near[0, 1] and not near[2, 3] and near.diagonal().all()


def test_chained_links_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "LINKS_PER_TASK", 40)
    chain = [(i, i + 3) for i in range(300)] + [(900, 901), (902, 901), (900, 901)]
    links = spark.createDataFrame(chain, "set_id long, root long").repartition(16)
    found = {r.set_id: r.component for r in lsh_forest.linked_sets(links).collect()}
    assert found == {i: i % 3 for i in range(303)} | {900: 900, 901: 900, 902: 900}


def test_empty_table(spark):
    assert lsh_forest.similar_document_groups(spark.createDataFrame([], SCHEMA)).count() == 0
