"""What the ZIPs recommended for each preference option are really like.

A form that asks for a high income should lead to ZIPs with high incomes. The
report puts the measured value of the recommended ZIPs beside every option of the
prediction grid, so that options without the promised effect stand out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.constants import PREFERENCES

# Each preference with the area measure that shows its effect. Education and home
# type have none.
EFFECT_MEASURES = {
    "income": "avg_inc", "family": "pct_fam", "bedroom": "avg_bd", "sqft": "avg_spft",
    "year_built": "avg_y", "school": "el", "centrality": "ind_walk", "price": "avg_price",
    "age": "val_age",
}


def preference_effects(grid: DataFrame, profile: DataFrame) -> DataFrame:
    """Per metro, preference and code: combinations, those measured and their mean value.

    ``grid`` is the output of ``combine_predictions`` and ``profile`` that of
    ``zip_profile``. A ZIP counts as often as the grid recommends it. The grid is
    counted per ZIP and code first, within each task, so the join meets one row for each.
    """
    codes = [F.col(column).alias(field) for field, _, column in PREFERENCES if field in EFFECT_MEASURES]
    options = (grid.where(F.col("pred").isNotNull()).select("cbsa", "pred", *codes)
               .unpivot(["cbsa", "pred"], list(EFFECT_MEASURES), "preference", "code")
               .groupBy("cbsa", "preference", "code", F.col("pred").alias("zipcode"))
               .agg(F.count("*").alias("n")))
    measures = (profile.select("zipcode", *(F.col(measure).cast("double").alias(field)
                                            for field, measure in EFFECT_MEASURES.items()))
                .unpivot("zipcode", list(EFFECT_MEASURES), "preference", "value")
                .where(F.col("value").isNotNull()))
    measured = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
    return (options.join(measures, ["zipcode", "preference"], "left")
            .groupBy("cbsa", "preference", "code")
            .agg(F.sum("n").alias("combinations"), measured.alias("measured"),
                 (F.sum(F.col("n") * F.col("value")) / F.nullif(measured, F.lit(0))).alias("mean_value")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the tests compare the function above with it.

def preference_effects_sql(grid_sql: str, profile_sql: str) -> str:
    parts = "\nUNION ALL\n".join(
        f"SELECT g.cbsa, '{field}' AS preference, g.{column} AS code, count(*) AS combinations, "
        f"count(z.{EFFECT_MEASURES[field]}) AS measured, "
        f"avg(CAST(z.{EFFECT_MEASURES[field]} AS DOUBLE)) AS mean_value "
        f"FROM g LEFT JOIN z ON g.pred = z.zipcode WHERE g.pred IS NOT NULL GROUP BY 1, 2, 3"
        for field, _, column in PREFERENCES if field in EFFECT_MEASURES)
    return f"WITH g AS ({grid_sql}), z AS ({profile_sql})\n{parts}"
