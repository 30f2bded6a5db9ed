"""Piece ids and decoded texts against the sentencepiece library."""

import os
import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from homescope.llm import sentence_pieces


def test_ids_match_the_library_and_decode_back(spark):
    random.seed(8)
    model = sentence_pieces.read_model(os.environ["TOKENIZER_DIR"])
    library = SentencePieceProcessor(model_proto=model)
    texts = ["", " ", "   ", "\n", "a\n\nb ", "日本語 😀 ok", "<s> <unk> <0x41>", "\x00a\tb", "x" * 20_000,
             "-" * 333, "MERCHANTABILITY includegraphics", "word and another " * 3000, "é ﬁ"]
    texts += ["".join(random.choices("abcdeéitnrs  -_=/#.\n0123ABC", k=300)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, texts[5]])],
                                 "doc_id long, text string, ids string")
    rows = (docs.select("doc_id", sentence_pieces.encoded(F.col("text"), model).alias("ids"))
            .select("*", sentence_pieces.decoded(F.col("ids"), model).alias("back")).collect())
    both = docs.select("doc_id", sentence_pieces.encoded_and_decoded(F.col("text"), model).alias("x"))
    assert both.select("doc_id", "x.*").collect() == rows
    found = {r["doc_id"]: (r["ids"], r["back"]) for r in rows}
    assert found[len(texts)] == (None, None)
    assert found[len(texts) + 1] == found[5]
    for i, text in enumerate(texts):
        assert found[i] == (library.encode(text), text)
