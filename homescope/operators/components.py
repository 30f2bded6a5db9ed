"""Connected components of items linked through shared keys, on DataFrames.

Items (listing ids) and keys (address keys) form a bipartite graph. Each
round every key takes the smallest label of its items, every item takes the
smallest label of its keys, and then every item jumps to the label of its
label (pointer jumping), which roughly halves the remaining distance each
round. All steps are group-bys with map-side partial aggregation, so a key
shared by a third of the rows costs one small partial row per task.

Each round's labels are saved with ``checkpoint()`` to the shared folder
named by ``spark.checkpoint.dir``, which cuts the lineage and lets a lost
executor recompute from the last round instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homescope.session import shared_root


def connected_components(edges: DataFrame, item: str, key: str,
                         checkpoint: bool = True,
                         rows_per_task: int | None = None) -> DataFrame:
    """(item, component) where component is the smallest item id in the component.

    ``edges`` holds (item, key) pairs; rows with a null key are ignored.
    Items without any edge are not returned. Rounds continue until no label
    changes; labels only decrease, so this always ends.

    With ``rows_per_task``, every step uses only as many tasks as the edges need,
    which spares small graphs the many tiny files of each shuffle.
    """
    e = edges.where(F.col(key).isNotNull()).select(item, key).distinct()
    if checkpoint:
        shared_root(e.sparkSession)
        e = e.checkpoint()
    tasks = -(-e.count() // rows_per_task) if rows_per_task else 0

    def sized(df: DataFrame) -> DataFrame:
        return df.coalesce(max(tasks, 1)) if rows_per_task else df

    e = sized(e)
    labels = e.groupBy(item).agg(F.min(item).alias("label"))
    total = _label_sum(labels)
    while True:
        key_label = sized(e.join(labels, item).groupBy(key)
                          .agg(F.min("label").alias("key_label")))
        pulled = sized(e.join(key_label, key).groupBy(item)
                       .agg(F.min("key_label").alias("label")))
        # Pointer jumping: an item adopts its label's own label.
        hop = pulled.select(F.col(item).alias("_l"), F.col("label").alias("_ll"))
        jumped = (pulled.join(hop, pulled["label"] == hop["_l"], "left")
                  .select(item, F.least("label", F.coalesce("_ll", "label")).alias("label")))
        if checkpoint:
            jumped = sized(jumped).checkpoint()
        labels = jumped
        # Labels never increase, so an unchanged sum means no label changed.
        new_total = _label_sum(labels)
        if new_total == total:
            break
        total = new_total
    return labels.withColumnRenamed("label", "component")


def _label_sum(labels: DataFrame) -> int:
    """Exact sum of all labels (decimal, so it cannot overflow)."""
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
