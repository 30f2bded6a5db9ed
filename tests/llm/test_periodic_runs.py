"""Periodic runs against a search over every period and place."""

import hashlib
import random
import re

from homescope.llm import periodic_runs

SCHEMA = "doc_id long, text string, runs string"


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_runs(words):
    runs = set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            shortest = not any(start <= s and end == s + n == end and s == start and period % q == 0
                               for s, n, q in runs if q < period)
            if end - start >= max(24, 3 * period) and shortest:
                runs.add((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def plain_row(doc_id, text, *_):
    words = plain_words(text)
    runs = plain_runs(words)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    best = (None,) * 4
    for s, n, q in runs:
        if best[0] is None or n * best[2] > best[1] * q:
            best = (s, n, q, 1000 * n // q)
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    kept = " ".join(w for i, w in enumerate(words) if i not in gone)
    return (doc_id, len(runs), *best, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)))


def made_up_documents():
    random.seed(11)
    texts = ["", None, " \n\t", "x " * 5000, "a b " * 12, "a b " * 11 + "a", "a b " * 11 + "a b c",
             " é  " * 30, "a\x1cb " * 24]
    for _ in range(250):
        words = []
        for _ in range(random.randrange(1, 6)):
            unit = random.choices("abcdefgh"[:random.choice([2, 3, 8])], k=random.randrange(1, 40))
            repeated = unit * random.randrange(1, 9)
            words += repeated[random.randrange(len(unit)):len(repeated) - random.randrange(len(unit))]
            words += random.choices(["p", "q", "a", "b"], k=random.randrange(6))
        texts.append(random.choice([" ", "\n", " \t "]).join(words))
    # Every period from 1 to 130, just at and just below three repeats.
    for period in range(1, 131):
        unit = [f"w{i}" for i in range(period)]
        size = max(24, 3 * period)
        texts += [" ".join(["lead"] * (period % 17) + (unit * 25)[:size - cut] + ["end"])
                  for cut in (0, 1)]
    return [(i, text, None) for i, text in enumerate(texts)] + [(None, "z " * 30, None), (3, None, "x")]


def test_runs_match_plain_search(spark):
    docs = made_up_documents()
    found = periodic_runs.runs_report(spark.createDataFrame(docs, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted((plain_row(*d) for d in docs), key=str)


def test_long_text_with_a_long_period(spark):
    """A run whose period spans thousands of words, inside a text of 60,000."""
    random.seed(2)
    unit = [f"w{random.randrange(50)}" for _ in range(7001)]
    words = ["start", *unit, *unit, *unit[:-1], *unit[-1:], *(f"x{i}" for i in range(40_000))]
    row = periodic_runs.collapse_runs(
        spark.createDataFrame([(1, " ".join(words), None)], SCHEMA)).first()
    assert [tuple(r) for r in row["runs"] if r["period"] > 100] == [(1, 21_003, 7001)]
    assert row["collapsed"].split() == words[:7002] + words[21_004:]


def test_empty_table(spark):
    assert periodic_runs.runs_report(spark.createDataFrame([], SCHEMA)).count() == 0
