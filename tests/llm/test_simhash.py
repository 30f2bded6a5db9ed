"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from homescope.llm import simhash

SCHEMA = "doc_id long, text string, root string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.translate(dict.fromkeys(map(ord, "\t\n\r\x0b\x0c"), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(docs):
    prints = [plain_fingerprint(text) for _, text, *_ in docs]
    group = list(range(len(docs)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [[d[0] for d, h in zip(docs, group) if h == g and d[0] is not None] for g in group]
    return sorted(((d[0], f"{p:016x}", min(i, default=None)) for d, p, i in zip(docs, prints, ids)),
                  key=str)


def made_up_documents():
    random.seed(3)
    words = [f"w{i}" for i in range(300)] + ["É", "ß", "a\u00a0b", "\u2028"]
    docs = [" ".join(random.choices(words, k=random.choice([1, 2, 3, 40, 400]))) for _ in range(120)]
    for text in docs[:40]:
        copy = text.split(" ")
        copy[random.randrange(len(copy))] = "changed"
        docs += [" ".join(copy), text.upper() if text.isascii() else text]
    docs += ["", None, " \n\t", "A b\tC", "a B\r\nc", "x " * 60_000]
    return [(i, text, None) for i, text in enumerate(docs)] + [(None, docs[0], "no id"), (7, docs[7], None)]


def test_groups_match_comparison_of_all_pairs(spark):
    docs = made_up_documents()
    found = simhash.near_duplicate_groups(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == plain_groups(docs)


def test_links_between_many_near_fingerprints(spark):
    """Fingerprints two bits apart in a chain, more than a tile holds."""
    random.seed(5)
    chain, value = [0], 0
    for _ in range(3000):
        value ^= sum(1 << b for b in random.sample(range(8), 2)) | 1 << random.randrange(8, 16)
        chain.append(value & 0xFFFF)
    prints = sorted(set(chain))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in links:
        group[top(a)] = top(b)
    near = {p: [q for q in (p ^ a ^ b for a in (0, *(1 << i for i in range(16)))
                            for b in (0, *(1 << i for i in range(16)))) if q in group] for p in prints}
    for p in prints:
        assert {top(q) for q in near[p]} == {top(p)}
    assert len(links) < sum(map(len, near.values())) / 2


def test_all_differences_of_one_and_two_bits(spark):
    masks = [1 << i for i in range(64)] + [1 << i | 1 << j for i in range(64) for j in range(i)]
    masks = np.array(masks, np.uint64).view(np.int64)
    for base in (0, -1, 0x0123456789ABCDEF):
        assert simhash.within_radius(np.array([base]), base ^ masks, 2).all()
        assert not simhash.within_radius(np.array([base]), base ^ masks ^ 0x700, 0).any()
    for mask in (-1 << 63, -1 << 63 | 1, -1 << 62):
        links = simhash.near_links(spark.createDataFrame([(5,), (5 ^ mask,)], "fp long")).collect()
        assert {x for link in links for x in link} == {5, 5 ^ mask}


def test_one_document_of_each_group_stays(spark):
    docs = made_up_documents()
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(docs, SCHEMA))
    assert kept.columns == ["doc_id", "text", "root"]
    expected = sorted({d for d, _, first in plain_groups(docs) if d == first and d is not None})
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == expected
    assert kept.where("doc_id is null").count() == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.keep_one_of_each_group(empty).count() == 0
