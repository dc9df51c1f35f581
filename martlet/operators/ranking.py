"""Exact ranking without pulling a whole group into one task.

``top_k_with_ties`` is a ranking window with a limit, which Spark applies within
each task before the shuffle.

``count_below`` gives, for every row, how many rows have a strictly smaller
value, or the sum of their weights, using range buckets and a prefix sum over bucket totals instead of one
global sort in a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.session import checkpoint_root


def top_k_with_ties(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", dense: bool = False) -> DataFrame:
    """Rows ranked at most ``k`` within each group.

    ``dense=False`` gives ``rank`` semantics (1 + strictly better rows; ties all
    kept).  ``dense=True`` gives gap-free ``row_number`` ranks, which needs a
    total ``order``.
    """
    rank = (F.row_number if dense else F.rank)().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)


def count_below(df: DataFrame, value: str, out: str, descending: bool = False,
                partitions: int | None = None, weight: Column | None = None) -> DataFrame:
    """Add ``out`` = number of rows, or sum of ``weight``, whose ``value`` is strictly smaller (or larger).

    Values are first counted per distinct value, range-partitioned, and the
    bucketing is checkpointed so bucket totals and in-bucket sums agree even if
    a stage is recomputed.  Bucket totals (one row per bucket) are turned into
    offsets; each bucket then sums its own smaller values.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value)
    sort_key = -v if descending else v
    counts = df.groupBy(value).agg(F.sum(F.lit(1) if weight is None else weight).alias("_n")).withColumn("_key", sort_key)
    bucketed = (
        counts.repartitionByRange(n_parts, "_key")
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = bucketed.groupBy("_bucket").agg(F.sum("_n").alias("_total"))
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    inside = Window.partitionBy("_bucket").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.select(
        value, "_bucket", F.coalesce(F.sum("_n").over(inside), F.lit(0)).alias("_before")
    ).join(F.broadcast(offsets), "_bucket").select(
        value, (F.col("_offset") + F.col("_before")).alias(out)
    )
    return df.join(ranked, df[value].eqNullSafe(ranked[value]), "left").drop(ranked[value])
