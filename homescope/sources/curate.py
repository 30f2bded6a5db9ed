"""Curating the raw tables: ZIP key audit, normalisation and quarantine.

Raw tables write ZIP codes in several ways (missing leading zeros, ZIP+4,
stray spaces). Curation reads every table with its declared schema, turns
the ZIP column into a five-digit key, sets aside rows without a usable key
(tagged with their table name) and writes de-duplicated curated copies.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homescope.functions.keys import zip5, zip5_sql, zip_form
from homescope.schemas import TABLE_NAMES, ZIP_KEYED_TABLES
from homescope.sources.tables import read_table

# Tables audited for key forms, with the column holding a ZIP.
AUDITED_KEYS = [(t, "zipcode") for t in [
    "listing", "yelp_zc", "census_final", "census_final_2020", "price_census",
    "accessibility_enriched", "zipcode_level_listing_detail", "listings_enriched_final",
]] + [("predictions", "pred")]


def zip_key_forms(df: DataFrame, table_name: str, column: str = "zipcode") -> DataFrame:
    """Rows of one table counted by how its ZIP column is written."""
    return (df.select(zip_form(column).alias("form")).groupBy("form")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "form", "rows"))


def zip_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Key forms of every audited table (each scan reads only its ZIP column)."""
    parts = [zip_key_forms(tables[t], t, c) for t, c in AUDITED_KEYS if t in tables]
    return reduce(DataFrame.unionByName, parts)


def curate(df: DataFrame, has_zip: bool) -> DataFrame:
    """Distinct rows with ZIP5 keys, how often each came (``copies``) and whether it is ``rejected``.

    Rejected rows, those without a usable ZIP, keep their ``zipcode`` as it was.
    """
    columns = df.columns
    key = zip5("zipcode") if has_zip else F.lit(0)
    keyed = df.withColumn("rejected", key.isNull())
    if has_zip:
        keyed = keyed.withColumn("zipcode", F.coalesce(key, "zipcode"))
    return keyed.groupBy(*columns, "rejected").agg(F.count("*").alias("copies"))


def load_curated_tables(spark: SparkSession, source_dir: str, out_dir: str,
                        names: list[str] | None = None, parallel: int = 4) -> DataFrame:
    """Curate every table into ``out_dir`` and return one summary row per table.

    Each table is read once and written once, to ``<out>/table_name=<table>``, with
    accepted and rejected rows in folders of their own. Tables are curated as
    concurrent Spark jobs. The summary counts the stored rows, so tasks that ran
    twice don't change it.
    """
    out, names = out_dir.rstrip("/"), names or TABLE_NAMES

    def store(name: str) -> None:
        (curate(read_table(spark, source_dir, name), name in ZIP_KEYED_TABLES)
         .write.partitionBy("rejected").parquet(f"{out}/table_name={name}"))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(store, names))
    stored = spark.read.schema("copies bigint, table_name string, rejected boolean").parquet(out)
    counts = stored.groupBy("table_name").agg(
        F.sum("copies").alias("rows_in"),
        F.sum(F.when(F.col("rejected"), F.col("copies"))).alias("rows_rejected"),
        F.count_if(~F.col("rejected")).alias("rows_out"))
    # Empty tables store no rows.
    return (spark.createDataFrame([(n,) for n in names], "table_name string")
            .join(counts, "table_name", "left").na.fill(0))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the tests compare the functions above with it.

_FORM = """CASE WHEN {c} IS NULL THEN 'null'
     WHEN regexp_full_match({c}, '[0-9]{{5}}') THEN 'five'
     WHEN regexp_full_match({c}, '[0-9]{{1,4}}') THEN 'short'
     WHEN regexp_full_match({c}, '[0-9]{{5}}-[0-9]{{4}}') THEN 'plus4'
     WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'),
                            '[0-9]{{1,5}}|[0-9]{{5}}-[0-9]{{4}}') THEN 'padded'
     ELSE 'other' END"""

ZIP_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_FORM.format(c=c)} AS form, count(*) AS rows FROM {t} "
    f"GROUP BY 2" for t, c in AUDITED_KEYS)


def _load_curated_tables_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        if name in ZIP_KEYED_TABLES:
            z = zip5_sql("zipcode")
            parts.append(
                f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in, "
                f"(SELECT count(*) FROM {name} WHERE ({z}) IS NULL) AS rows_rejected, "
                f"(SELECT count(*) FROM (SELECT DISTINCT * REPLACE ({z} AS zipcode) "
                f"FROM {name} WHERE ({z}) IS NOT NULL)) AS rows_out")
        else:
            parts.append(
                f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in, "
                f"CAST(0 AS BIGINT) AS rows_rejected, "
                f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_out")
    return "\nUNION ALL\n".join(parts)


LOAD_CURATED_TABLES_SQL = _load_curated_tables_sql()
