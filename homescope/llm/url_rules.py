"""Allow and block rules for URLs as a sort-merge range join.

A rule names a host, with all its subdomains, and the start of a path. Written
with its host's labels reversed, a rule is a prefix, and all keys with that
prefix form an interval. URLs and the ends of the intervals are sorted together
and swept once. Intervals are nested or apart, so the rules that are open at any
point form a stack; the one on top is the longest that fits.

The sweep runs in range partitions of the sorted keys; the stack that is open at
the end of one partition is carried into the next.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homescope.llm.common import read_corpus
from homescope.session import shared_root

ALLOW, BLOCK = "allow", "block"
RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host to ``?``, ``#`` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def range_key(host: Column, path: Column) -> Column:
    """Reversed host labels, ``/`` and the path, as bytes. Hosts hold no ``/``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("/"), path).cast("binary")


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """(key, rule, verdict) of (verdict, ``host/path``) pairs; block wins if both are given."""
    given = F.array(*(F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
                      for verdict, rule in rules))
    return (spark.range(1).select(F.inline(given))
            .groupBy("rule").agg(F.max("verdict").alias("verdict"))
            .withColumn("host", F.substring_index("rule", "/", 1))
            .select(range_key(F.translate("host", UPPER, LOWER),
                              F.expr("substr(rule, length(host) + 1)")).alias("key"),
                    "rule", "verdict"))


def interval_ends(rules: DataFrame) -> DataFrame:
    """(key, stack) at both ends of each rule's interval.

    The stack holds the rules that are open from there on, the longest last.
    An interval ends behind all keys that start with the rule's: the byte 255
    does not occur in UTF-8.
    """
    prefixes = rules.select("key", F.explode(F.expr(
        "transform(sequence(1, length(key)), n -> substring(key, 1, n))")).alias("prefix"))
    outer = rules.select(F.col("key").alias("prefix"), F.struct(
        F.length("key").alias("size"), "rule", "verdict").alias("outer"))
    stacks = (prefixes.join(outer, "prefix").groupBy("key")
              .agg(F.sort_array(F.collect_list("outer")).alias("stack")))
    closed = F.expr("slice(stack, 1, size(stack) - 1)")
    return stacks.select("key", "stack").union(
        stacks.select(F.concat("key", F.unhex(F.lit("FF"))), closed))


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict) for each distinct (host, path) that a rule fits."""
    ends = interval_ends(rules).withColumns({"host": F.lit(None).cast("string"),
                                             "path": F.lit(None).cast("string")})
    # A URL is looked up once for each parent domain (or its host) that a rule could name.
    labels = rules.agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), "[.]")))).first()[0] or 1
    domains = F.expr(f"transform(sequence(1, least({labels}, size(split(host, '[.]')))), "
                     "n -> substring_index(host, '.', -n))")
    probes = (urls.select("host", "path").where("host != ''").distinct()
              .select("host", "path", F.explode(domains).alias("domain"))
              .select(range_key(F.col("domain"), F.col("path")).alias("key"),
                      F.lit(None).cast(ends.schema["stack"].dataType).alias("stack"), "host", "path"))
    shared_root(urls.sparkSession)
    # An interval's end comes before URLs with the same key: nulls sort first.
    sweep = ["key", "host", "path"]
    events = (ends.unionByName(probes).repartitionByRange(*sweep)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    last = events.where("stack is not null").groupBy("part").agg(
        F.max_by("stack", "key").alias("stack"))
    parts = events.select("part").distinct().join(last, "part", "left")
    # One row per partition, so this window is small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("stack", True).over(before).alias("carried"))
    so_far = Window.partitionBy("part").orderBy(*sweep)
    top = F.element_at(F.coalesce("open", "carried"), -1)
    return (events.withColumn("open", F.last("stack", True).over(so_far))
            .where("host is not null").join(carried, "part")
            .where(F.size(F.coalesce("open", "carried")) > 0)
            .groupBy("host", "path").agg(F.max(top).alias("top"))
            .select("host", "path", "top.rule", "top.verdict"))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES,
               default: str = ALLOW) -> DataFrame:
    """(page_id, host, path, rule, verdict) of each row of ``pages``.

    The longest rule that fits decides; without one the rule is null and the
    verdict is ``default``. Null URLs and those without ``://`` have an empty
    host and path, which no rule fits. Repeated rows each get their verdict.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path"))
    found = longest_rules(urls, rule_table(pages.sparkSession, rules))
    return urls.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def pages_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the URL rules on every page."""
    return judge_urls(read_corpus(spark, source_dir, "pages"))
