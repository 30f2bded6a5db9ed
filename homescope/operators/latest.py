"""Keyed "newest version wins" reduction, mergeable in any order.

A *state* row holds one key's winning version plus the set of version times
seen. Reducing a union of states (or of raw rows turned into states) by key
gives the same result whatever the order or repetition of the inputs, which
makes batch merges and stream upserts idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_state(df: DataFrame, version_col: str) -> DataFrame:
    """Turn raw rows into single-version states (adds ``versions_seen``)."""
    return df.withColumn("versions_seen", F.array(F.col(version_col)))


def preference_order(preference: Sequence[Column], value_cols: Sequence[str]) -> Column:
    """A struct that sorts rows by ``preference``, then by every value (nulls last)."""
    ties = [x for c in value_cols
            for x in (F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(f"_v_{c}"))]
    return F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)], *ties)


def reduce_states(states: DataFrame, key: str, preference: Sequence[Column],
                  value_cols: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``preference``.

    ``preference`` lists ascending sort expressions (negate a time to make
    the newest first); ties fall through to ``value_cols`` so the winner is
    deterministic. ``versions_seen`` is the union of the inputs' sets.
    The smallest sort key holds the winner's values, so each row is shuffled
    once and reduced within its task first.
    """
    cols = [c for c in value_cols if c != key]
    agg = states.groupBy(key).agg(
        F.min(preference_order(preference, cols)).alias("_w"),
        F.array_distinct(F.flatten(F.collect_set("versions_seen"))).alias("versions_seen"),
    )
    return agg.select(key, *[F.col(f"_w._v_{c}").alias(c) for c in cols], "versions_seen")
