"""Judge URLs by a list of rules on host suffixes and path prefixes.

Each distinct URL is expanded into every expression that a rule could have: the
suffixes of its host with as many labels as some rule has, and the prefixes of
its path as long as some rule's.  So the work per URL follows the rules' shapes,
however long its host is.  Expressions meet the rules on the first four bytes of their digest, a
small key to ship; the full digests then confirm a match.  Of the rules that
fit a URL the longest wins, then the one with the longer host, then a block.

A URL without ``://`` has an empty host and path, which no rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"
#: Rules of the page table: verdict, host, path.
PAGE_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/")]
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path).cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", result: str = "judged") -> DataFrame:
    """``pages`` with a struct: ``host``, ``path``, the winning ``rule`` or null, and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``, which starts with a slash.
    A column of ``pages`` that has the struct's name is replaced.
    """
    lengths = sorted(r.n for r in rules.select(F.length("path").alias("n")).distinct().collect())
    listed = rules.select("verdict", F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                          _digest(F.col("host"), F.col("path")).alias("digest"))
    listed = listed.withColumn("short", F.substring("digest", 1, 8))
    urls = pages.select(F.col(url_col).alias("_url")).where("_url is not null").distinct()
    labels = sorted(r.n for r in rules.select(F.size(F.split("host", r"\.")).alias("n")).distinct().collect())
    # A host with fewer labels gives itself.
    suffixes = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in labels))) if labels else F.array().cast("array<string>")
    paths = F.filter(F.array(*(F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths)) if lengths
                     else F.array().cast("array<string>"), lambda p: p.isNotNull())
    expressions = (urls.select("_url", host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"))
                   .select("_url", F.explode(suffixes).alias("suffix"), paths.alias("paths"))
                   .select("_url", "suffix", F.explode("paths").alias("prefix"))
                   .select("_url", _digest(F.col("suffix"), F.col("prefix")).alias("found"))
                   .withColumn("short", F.substring("found", 1, 8)))
    strength = F.struct(F.length("rule"), "host_length", (F.col("verdict") == "block"))
    winners = (expressions.join(listed, "short").where("found = digest").groupBy("_url")
               .agg(F.max_by(F.struct("rule", "verdict"), strength).alias("_winner")))
    out = pages.drop(result)
    url = out[url_col]
    return out.join(winners, url == winners["_url"], "left").select(
        *(out[c] for c in out.columns),
        F.struct(host_of(url).alias("host"), path_of(url).alias("path"), F.col("_winner.rule").alias("rule"),
                 F.coalesce("_winner.verdict", F.lit(DEFAULT_VERDICT)).alias("verdict")).alias(result))


def judged_pages(spark, sf_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge_urls(pages, rules).select("page_id", "judged.*")
