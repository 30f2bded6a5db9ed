"""The stages in a row: each gets what the one before it kept."""

import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_hand_on_documents(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[1] > sizes[3] > 0 and sizes[3] == sizes[4]
    assert docs.select("doc_id").distinct().count() == sizes[-1]
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
