"""Packing against the tokenizer's own ids and a plain search for the tightest window."""

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from homescope.llm import packing

SCHEMA = "doc_id long, text string, sequence_id string"


def tokenizer_json():
    return packing.read_tokenizer(os.environ["TOKENIZER_DIR"])


def test_best_fit_takes_the_tightest_window():
    random.seed(1)
    lengths = sorted((random.randint(1, 100) for _ in range(500)), reverse=True)
    room, expected = [], []
    for length in lengths:
        fitting = [r for r in room if r >= length]
        if fitting:
            i = room.index(min(fitting))
        else:
            i = len(room)
            room.append(100)
        room[i] -= length
        expected.append(sorted(room))
    placed, left = packing.best_fit(lengths, 100), defaultdict(lambda: 100)
    for (number, offset), length, rooms in zip(placed, lengths, expected):
        assert offset == 100 - left[number]
        left[number] -= length
        assert sorted(left.values()) == rooms


def test_sequences_hold_every_id_once(spark):
    random.seed(2)
    words = ["hello", "World", "don't", "über", "naïve", "12,345", "<|endoftext|>", "a\u00a0b",
             "e\u0301", "ΑΣ", "日本語", "\x1c", "x_y", "--",
             *(f"{w}{m}" for w in ("TÜRKÇESİ", "İ", "Σ") for m in ".,!?:;")]
    texts = ["", None, "\n", "z" * 5000, "word " * 9000]
    texts += [random.choice(" \n\t").join(random.choices(words, k=random.randint(1, 900)))
              for _ in range(80)]
    docs = [(i, text, "clash") for i, text in enumerate(texts)]
    packed = packing.pack_documents(spark.createDataFrame(docs, SCHEMA), tokenizer_json(),
                                    window=512, group_bytes=50_000).collect()
    plain = Tokenizer.from_str(tokenizer_json())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in packed:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        by_doc[row["doc_id"]].append((row["start"], ids, row["doc_tokens"]))
        by_sequence[row["sequence_id"]].append((row["offset"], len(ids)))
    for doc_id, text, _ in docs:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        pieces = sorted(by_doc[doc_id])
        assert [i for _, part, _ in pieces for i in part] == ids
        assert [s for s, _, _ in pieces] == list(range(0, len(ids), 512))
        assert {n for _, _, n in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512


def test_null_texts_without_id_are_spread_over_groups(spark):
    docs = spark.createDataFrame([(None, None, None)] * 2000, SCHEMA)
    packed = packing.pack_documents(docs, tokenizer_json(), group_bytes=10_000)
    sizes = [r["count"] for r in packed.groupBy(F.shiftright("sequence_id", 32)).count().collect()]
    assert len(sizes) == 13 and sum(sizes) == 2000 and max(sizes) < 300


def test_digests_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "hello", None)], SCHEMA)
    packed = packing.pack_documents(docs, tokenizer_json())
    row = packing.piece_digests(packed).first()
    assert (row["length"], row["doc_tokens"], row["offset"]) == (2, 2, 0)
    assert packing.pack_documents(docs.limit(0), tokenizer_json()).count() == 0
