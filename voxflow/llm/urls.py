"""URL filters: lists of allowed and blocked sites, applied to any number of URLs.

A rule names a host and a path, such as ``example.com/en/``. It fits a URL if the URL's host is that
host or one below it, and its path starts with the rule's; of several, the longest counts. Every URL
stands for a handful of such host-and-path keys. A blocked Bloom filter over the rules passes the
few keys that may be listed, and an exact hash join removes its false positives. All steps are Spark
expressions.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxflow.llm import bloom, corpus

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Sites by top-level domain and language section: (host, path, verdict).
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark, hash or the end, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hash(host_: Column, path_: Column) -> Column:
    return F.xxhash64(host_, path_)


def filter_bits(rules: int) -> int:
    """Size of the Bloom filter for a number of rules: a 64-bit block for every four, as a power of two.

    It has 4,096 blocks at least and two million (16 MB) at most, enough for eight million rules. Longer
    lists pass more keys that are not listed to the exact join.
    """
    return min(21, max(12, ceil(log2(max(rules, 1) / 4))))


def judge(urls: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``urls`` (a column url and any others, but not these four).

    ``rules`` has host, path and verdict; of two rules for one host and path, the blocking one counts.
    A URL that no rule fits gets ``otherwise`` and a null rule, as does a null URL or one without
    ``://``, whose host and path are empty. Every input row gives one row. Rules without a host or
    path are ignored.
    """
    rules = (rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), "verdict")
             .filter("rule_host is not null and rule_path is not null")
             .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict")))
    # A path has a key for each length that a rule's path has; URLs bound how many lengths there are.
    depths = {r[0]: r["count"] for r in rules.groupBy(F.length("rule_path")).count().collect()}
    bits = filter_bits(sum(depths.values()))
    listed = bloom.build(rules.select(_hash(F.col("rule_host"), F.col("rule_path")).alias("key")), "key", bits)

    distinct = urls.select("url").filter(F.col("url").contains("://")).distinct()
    labels = F.split(host(F.col("url")), r"\.")
    keys = (distinct.select("url", path(F.col("url")).alias("full"), labels.alias("labels"))
            .select("url", "full", F.explode(F.expr(
                "transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))"
            )).alias("rule_host"))
            .select("url", "full", "rule_host", F.explode(F.array(*map(F.lit, depths or [0]))).alias("depth"))
            .filter(F.length("full") >= F.col("depth"))
            .select("url", "rule_host", F.expr("substring(full, 1, depth)").alias("rule_path")))
    possible = keys.filter(bloom.may_contain(listed.scalar(), _hash(F.col("rule_host"), F.col("rule_path")), bits))
    size = F.length("rule_host") + F.length("rule_path")
    found = (possible.join(rules, ["rule_host", "rule_path"])
             .groupBy("url").agg(F.max(F.struct(size, F.length("rule_host"), F.concat("rule_host", "rule_path").alias("rule"),
                                                "verdict")).alias("best"))
             .select(F.col("url").alias("_url"), F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")))
    return (urls.join(found, F.col("url") == F.col("_url"), "left").drop("_url")
            .withColumns({"host": host(F.col("url")), "path": path(F.col("url")),
                          "verdict": F.coalesce("verdict", F.lit(otherwise))}))


def judge_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page's URL by the site rules: page_id, host, path, rule, verdict."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    pages = corpus.read(spark, tables, "pages").select("page_id", "url")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
