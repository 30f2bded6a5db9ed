"""Licence scan against a comparison of every passage with every template."""

import random
import re
import textwrap

from homescope.llm import licences
from homescope.llm.licence_templates import LICENCE_TEMPLATES

SCHEMA = "doc_id long, text string, licence string"


NOTICES = [
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at "
     "your option) any later version."),
    ("GPL-3.0", "This tool is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
     "your option) any later version."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "The text is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "These maps are licensed under CC BY-NC-ND 4.0."),
    ("BSD-2-Clause", "It is licensed under the BSD 2-Clause License."),
]


def best_scores(text):
    """The best score of each licence over all passages and runs of words of ``text``."""
    lines = text.split("\n")
    passages = [text, *re.split(r"\n\s*\n", text), *lines,
                *(s for line in lines for s in re.split(r"(?<=[.!?])\s+", line))]
    words = licences.normalised_words(text)
    found = {}
    for name, template in LICENCE_TEMPLATES:
        other, length = licences.template_bigrams(template), len(licences.normalised_words(template))
        sets = [licences.template_bigrams(passage) for passage in passages]
        sets += [set(zip(words[at:at + length], words[at + 1:at + length])) for at in range(len(words) - 1)
                 if (words[at], words[at + 1]) in other]
        score = max((2 * len(s & other) / (len(s) + len(other)) for s in sets), default=0)
        found[name] = max(score, found.get(name, 0))
    return {name: score for name, score in found.items() if score >= licences.LEAST_SCORE}


def test_scan_matches_comparison_with_all_templates(spark):
    random.seed(9)
    other = "some plain words of another text about houses under the old trees".split()
    texts = []
    for _, template in LICENCE_TEMPLATES * 4:
        words = template.split()
        for _ in range(random.randint(0, 3)):
            words[random.randrange(len(words))] = random.choice(other)
        around = " ".join(random.choices(other, k=30))
        texts.append(f"{around}.{random.choice(['', chr(10), ' ', chr(10) * 2])}{' '.join(words)}\n\n{around}")
    texts += [t.upper() for _, t in LICENCE_TEMPLATES] + ["", "license", "no match here " * 20_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(9999, None, None), (None, texts[-4], None)]
    found = {}
    for row in licences.scan_licences(spark.createDataFrame(rows, SCHEMA)).collect():
        found.setdefault(row["doc_id"], {})[row["licence"]] = row["score"]
    assert found.pop(None)
    # Each text holds one notice; the licence closest to it is reported alone.
    for i, text in enumerate(texts):
        scores = best_scores(text)
        reported = found.get(i, {})
        assert len(reported) == bool(scores) and reported.items() <= scores.items()
        assert max(reported.values(), default=0) == max(scores.values(), default=0)


def test_notices_in_comments_and_within_sentences(spark):
    code = "import os\nprint(os.getcwd())\n" * 30
    cases = []
    for name, template in LICENCE_TEMPLATES:
        for mark in (" * ", "# ", "// "):
            lines = textwrap.wrap(template, 30, break_on_hyphens=False, break_long_words=False)
            header = "\n".join(mark + line for line in ["Copyright 2020 An Author", "", *lines, "", "See the manual."])
            cases.append((name, template, f"{header}\n{code}"))
    cases.append(("MIT", "licensed under the MIT License", "This module is licensed under the MIT License and "
                  "ships with all of its tools for old houses."))
    docs = spark.createDataFrame([(i, text, None) for i, (_, _, text) in enumerate(cases)], SCHEMA)
    found = {(r["doc_id"], r["licence"]): r for r in licences.scan_licences(docs).collect()}
    for i, (name, template, text) in enumerate(cases):
        row = found[i, name]
        assert row["score"] == 1 and row["passage"] in text
        # A shorter notice of the same licence may lie within the longer one.
        passage, whole = (" ".join(licences.normalised_words(t)) for t in (row["passage"], template))
        assert passage in whole
    assert row["passage"] == template


def test_notices_are_told_apart(spark):
    around = "Old houses stand under the trees of the town. " * 3
    texts = [f"{around}{notice} {around}" for _, notice in NOTICES]
    pairs = [(a, b) for a in NOTICES for b in NOTICES if a[0] < b[0]]
    texts += [f"{a[1]}\n\n{around}\n{b[1]}" for a, b in pairs]
    expected = [{name} for name, _ in NOTICES] + [{a[0], b[0]} for a, b in pairs]
    found = {}
    for row in licences.scan_licences(spark.createDataFrame(
            [(i, text, None) for i, text in enumerate(texts)], SCHEMA)).collect():
        found.setdefault(row["doc_id"], set()).add(row["licence"])
    assert [found.get(i) for i in range(len(texts))] == expected


def test_empty_table(spark):
    assert licences.scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0
