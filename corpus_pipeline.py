"""A training corpus from raw documents, in stages that are each stored before the next."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from homescope.llm import importance, packing, pseudonyms, rule_forest, simhash
from homescope.llm.common import read_corpus
from homescope.session import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed limits and are no outliers in their word statistics."""
    return rule_forest.keep_passing(docs, read_corpus(spark, sf_dir, "labels"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling draws as resembling good text."""
    return importance.keep_sampled(docs, read_corpus(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data in their texts."""
    return pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs, packing.read_tokenizer(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``; every stage is stored in the shared folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, "corpus", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
