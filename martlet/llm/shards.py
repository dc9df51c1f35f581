"""Deal documents to shards of near equal bytes by a k-d tree over their metadata.

A node that holds several shards is split at a weighted median along its widest
dimension, until every leaf is one shard.  Neighbouring documents (of one
language, source or length) so end up together, and a shard can be skipped by
its metadata.

A dimension's values become positions between 0 and 1: each value owns a stretch
as wide as its share of all bytes, and a document a point in it.  So a
language or source with a third of all rows can be split anywhere, widths of
different dimensions compare, and a histogram of a node's positions finds its
median in one pass.  Each pass reads only ids, sizes and positions and sends a
few thousand counts per node.

Every row has a point of its own, so repeated rows, and rows without an id, are
dealt like any others.  Nulls are a value like any other; a null text has no bytes.  Every row counts
``overhead`` bytes besides its text.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.scratch import stored

SHARDS, OVERHEAD = 24, 8
#: Stretches per dimension, bins per node and pass, and parts in which a shard's rows are numbered.
_VALUES, _BINS, _PARTS = 4096, 4096, 64


def _stretch_of(column: str, kind: str) -> Column:
    """Bucket of a value: numbers by magnitude, anything else by hash."""
    if kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or kind.startswith("decimal"):
        scaled = F.signum(column) * F.log2(1 + F.abs(F.col(column))) * 16
        return F.greatest(F.lit(-_VALUES), F.least(F.lit(_VALUES), F.coalesce(F.round(scaled), F.lit(-_VALUES)))).cast("int")
    return F.pmod(F.xxhash64(F.col(column)), F.lit(_VALUES)).cast("int")


def _positions(rows: DataFrame, dims: list[str]) -> DataFrame:
    """Add p0, p1, ...: a position between 0 and 1 along each dimension."""
    kinds = dict(rows.dtypes)
    for i, dim in enumerate(dims):
        rows = rows.withColumn(f"v{i}", _stretch_of(dim, kinds[dim]))
    total = F.sum("bytes").over(Window.partitionBy())
    for i in range(len(dims)):
        before = F.sum("bytes").over(Window.orderBy(f"v{i}").rowsBetween(Window.unboundedPreceding, -1))
        stretches = (rows.groupBy(f"v{i}").agg(F.sum("size").cast("double").alias("bytes"))
                     .select(f"v{i}", (F.coalesce(before, F.lit(0.0)) / total).alias("from"), (F.col("bytes") / total).alias("width")))
        inside = F.pmod(F.xxhash64("row", F.lit(i)), F.lit(1 << 40)) / F.lit(float(1 << 40))
        rows = rows.join(F.broadcast(stretches), f"v{i}").withColumn(f"p{i}", F.col("from") + F.col("width") * inside).drop("from", "width", f"v{i}")
    return rows


def kd_shards(docs: DataFrame, dims: list[str], shards: int | None = None, target_bytes: int | None = None,
              id_col: str = "doc_id", text_col: str = "text", overhead: int = OVERHEAD) -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row; slots number a shard's rows from 0.

    Give the number of ``shards`` or their ``target_bytes``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), *(F.col(d).alias(f"d{i}") for i, d in enumerate(dims)))
    rows = stored(rows, "sizes")
    names = [f"d{i}" for i in range(len(dims))]
    rows = stored(_positions(rows, names).drop(*names).withColumn("node", F.lit(0)), "positions")
    count = shards or max(1, math.ceil((rows.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    # Leaves hold the shards [node, node + leaves).
    leaves = {0: count}
    while max(leaves.values()) > 1:
        spans = rows.groupBy("node").agg(*(f(f"p{i}").alias(f"{n}{i}") for i in range(len(dims)) for n, f in (("low", F.min), ("high", F.max)))).collect()
        open_nodes = []
        for s in spans:
            if leaves[s.node] > 1:
                widest = max(range(len(dims)), key=lambda i: s[f"high{i}"] - s[f"low{i}"])
                open_nodes.append((s.node, widest, s[f"low{widest}"], max(s[f"high{widest}"] - s[f"low{widest}"], 1e-12), leaves[s.node] // 2 / leaves[s.node]))
        if not open_nodes:
            break
        nodes = rows.sparkSession.createDataFrame(open_nodes, "node int, dim int, low double, width double, share double")
        position = reduce(lambda other, i: F.when(F.col("dim") == i, F.col(f"p{i}")).otherwise(other), range(len(dims)), F.lit(0.0))
        bins = (rows.join(F.broadcast(nodes), "node")
                .groupBy("node", "dim", "low", "width", "share", F.floor((position - F.col("low")) / F.col("width") * _BINS).alias("bin"))
                .agg(F.sum("size").alias("bytes")))
        in_node = Window.partitionBy("node")
        off = F.abs(F.sum("bytes").over(in_node.orderBy("bin")) - F.col("share") * F.sum("bytes").over(in_node))
        cuts = (bins.withColumn("off", off).groupBy("node", "dim", "low", "width").agg(F.min_by("bin", "off").alias("bin")).collect())
        branches = {}
        for c in cuts:
            left = leaves[c.node] // 2
            leaves[c.node + left] = leaves[c.node] - left
            leaves[c.node] = left
            branches[c.node] = (F.floor((F.col(f"p{c.dim}") - c.low) / c.width * _BINS) > c.bin, left)
        rows = stored(rows.withColumn("node", reduce(
            lambda other, n: F.when((F.col("node") == n) & branches[n][0], F.lit(n + branches[n][1])).otherwise(other),
            branches, F.col("node"))), "nodes")
    placed = rows.withColumnRenamed("node", "shard").withColumn("part", F.pmod(F.xxhash64("row"), F.lit(_PARTS)).cast("int"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows")).select("shard", "part", F.coalesce(before, F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "row")) - 1
    return (placed.withColumn("number", number).join(parts, ["shard", "part"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot")))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """The shard and slot of every document, by language, source and length."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return kd_shards(docs, ["lang", "source", "n_chars"], shards=SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
