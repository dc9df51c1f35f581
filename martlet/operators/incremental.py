"""Monthly revenue maintained as order batches arrive.

Batches of order rows (with the lines of orders first seen in them) are landed
under their batch ids.  One pass over what has landed then finds each touched
month's figures as of every batch that waits: revenue adds up over order rows,
an order or a customer counts from the batch that it first appears in.  Lines
always arrive with an order's first row.

After that the batches are merged one by one.  A merge adds the touched months'
new rows as a partition of its own, which is also the record that the batch is
merged; readers take each month's row from its newest batch.  A restart resumes
after the last batch recorded.  One that was stopped midway is simply done
again, and so is one that changed no month.  However many batches wait, the
history is read once, and a merge writes a few rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions.money import round_money
from martlet.functions.timecols import month_start
from martlet.operators.facts import line_totals
from martlet.sources.tables import find_table, write_parts

ORDER = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]


def revenue_by_batch(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per batch and month that it touches: the month's revenue, customers and orders as of that batch."""
    def first(*keys: str):
        return (F.row_number().over(Window.partitionBy(*keys).orderBy("batch_id")) == 1).cast("long")

    sold = orders.join(line_totals(items), "order_id").groupBy(*ORDER, "batch_id").agg(F.sum("_price_sum").alias("revenue"))
    bought = (sold.withColumn("orders", first(*ORDER))
              .groupBy(month_start("order_purchase_timestamp").alias("month"), "customer_id", "batch_id")
              .agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")))
    new_customer = F.when(F.col("customer_id").isNotNull(), first("month", "customer_id")).otherwise(0)
    changes = bought.withColumn("customers", new_customer).groupBy("month", "batch_id").agg(
        *(F.sum(c).alias(c) for c in ("revenue", "customers", "orders")))
    so_far = Window.partitionBy("month").orderBy("batch_id")
    return changes.select("batch_id", "month", round_money(F.sum("revenue").over(so_far)).alias("revenue"),
                          F.sum("customers").over(so_far).alias("unique_customers"),
                          F.sum("orders").over(so_far).alias("total_orders"))


class MonthlyRevenueLedger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.months = os.path.join(path, "monthly_revenue")

    def next_batch(self) -> int:
        """The first batch that is not merged yet."""
        merged = find_table(self.spark, self.months)
        return 0 if merged is None else merged.agg(F.max("batch_id")).first()[0] + 1

    def merge_batches(self, orders: DataFrame, items: DataFrame) -> int:
        """Merge the batches that wait, in order of their ``batch_id``, and return their number.

        Rows of batches that were merged before are left out.
        """
        start = self.next_batch()
        waiting = orders.where(F.col("batch_id") >= start)
        last = waiting.agg(F.max("batch_id")).first()[0]
        if last is None:
            return 0
        landed_orders = self._land("orders", waiting, last)
        landed_items = self._land("items", items.where(F.col("batch_id") >= start), last)
        month = month_start("order_purchase_timestamp")
        touched = waiting.select(month.alias("_month")).distinct()
        in_touched = landed_orders.join(touched, month.eqNullSafe(F.col("_month")), "left_semi")
        figures = revenue_by_batch(in_touched, landed_items).where(F.col("batch_id") >= start).checkpoint()
        for batch_id in range(start, last + 1):
            write_parts(figures.where(F.col("batch_id") == batch_id), self.months, ["batch_id"])
        return last + 1 - start

    def _land(self, name: str, df: DataFrame, last: int) -> DataFrame:
        """Store rows under their batches and return all that landed up to ``last``."""
        path = os.path.join(self.path, "landed", name)
        write_parts(df.hint("rebalance", "batch_id"), path, ["batch_id"])
        return self.spark.read.schema(df.schema).parquet(path).where(F.col("batch_id") <= last)

    def read(self) -> DataFrame:
        """The months as of the last merged batch."""
        rows = self.spark.read.parquet(self.months)
        newest = rows.groupBy("month").agg(F.max_by(F.struct("revenue", "unique_customers", "total_orders"), "batch_id").alias("row"))
        return newest.select("month", "row.*").orderBy(F.col("month").asc_nulls_first())
