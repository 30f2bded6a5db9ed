"""Operators that prepare text corpora for training language models.

Each module holds one operator (functions from DataFrames to a DataFrame) and
a job ``(spark, source_dir) -> DataFrame`` that applies it to a whole table.
"""
