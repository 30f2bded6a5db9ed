"""Languages of held-out documents, and texts without any."""

import os

from homescope.llm import language
from pyspark.sql import functions as F
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    found = language.documents_language(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    checked = (found.where("held_out").join(docs, "doc_id").where("lang is not null")
               .where(F.length("text") > 50))
    right, total = checked.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right / total > 0.95


def test_texts_without_language(spark):
    rows = [(1, "the cat and the dog", "en", "x"), (2, "le chat et le chien", "fr", "x"),
            (3, None, "en", None), (4, "12 + 34 !", None, None), (5, "", "fr", None), (10, "10 ² ½ ①", "en", None),
            (6, "the dog", None, None), (7, "le chien", None, None), (8, "Ω", None, None),
            (9, "the cat and the dog " * 60_000, None, None), (6, "the dog", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: (r["lang_pred"], r["score"])
             for r in language.identify_languages(docs, F.lit(True)).collect()}
    assert {i: found[i] for i in (3, 4, 5, 10)} == dict.fromkeys((3, 4, 5, 10), ("und", 0.0))
    assert [found[i][0] for i in (1, 2, 6, 7, 9)] == ["en", "fr", "en", "fr", "en"]
    assert found[8][0] in ("en", "fr") and all(0 <= s <= 1 for _, s in found.values())
    nothing = language.identify_languages(docs, F.lit(False)).select("lang_pred").distinct().collect()
    assert [r[0] for r in nothing] == ["und"]
    assert language.identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_more_than_64_languages():
    words = {f"l{i:03d}": f"{chr(0x4e00 + i)}{chr(0x5000 + i)}" * 3 for i in range(90)}
    filters = language.LanguageFilters.build(
        {name: next(language.ngram_hashes(text)) for name, text in words.items()})
    assert all(filters.predict(text) == (name, 1.0) for name, text in words.items())
