"""Erase persons from the stored tables while their orders stay countable.

What is to be erased is found first and stored, together with the report,
before any table changes.  A run that was stopped takes up those keys again, so
it misses no order whose link to the person is already gone, and every step
gives the same table however often it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.sources.tables import find_table, read_stored, stored_path, write_table

TABLES = ("customers", "shop_orders", "reviews")


def _marked(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``df`` with ``erased``: whether its ``column`` is among the keys."""
    return df.join(keys.select(F.col(keys.columns[0]).alias(column), F.lit(True).alias("erased")), column, "left").withColumn(
        "erased", F.coalesce("erased", F.lit(False)))


def find_erasures(spark: SparkSession, folder: str, persons: DataFrame, job: str) -> DataFrame:
    """Store the customers and orders to erase and the report in the folder ``job``; the report comes last.

    ``persons`` has one column of ``customer_unique_id`` values.
    """
    done = find_table(spark, stored_path(job, "report"))
    if done is not None:
        return done
    customers, orders, reviews = (read_stored(spark, folder, t) for t in TABLES)
    people = _marked(customers, persons.distinct(), "customer_unique_id")
    write_table(people.where("erased AND customer_id IS NOT NULL").select("customer_id").distinct(), job, "customers")
    bought = _marked(orders, _noted(spark, job, "customers"), "customer_id")
    write_table(bought.where("erased AND order_id IS NOT NULL").select("order_id").distinct(), job, "orders")
    written = _marked(reviews, _noted(spark, job, "orders"), "order_id")
    said = F.col("erased") & (F.col("review_comment_title").isNotNull() | F.col("review_comment_message").isNotNull())
    none = F.lit(0).cast("bigint")
    report = [rows.agg(F.count(F.lit(1)).alias("rows_before"), deleted.alias("rows_deleted"), changed.alias("rows_changed"))
              .select(F.lit(name).alias("table_name"), "*")
              for name, rows, deleted, changed in (("customers", people, F.count_if("erased"), none), ("shop_orders", bought, none, F.count_if("erased")),
                                                   ("reviews", written, none, F.count_if(said)))]
    write_table(report[0].unionByName(report[1]).unionByName(report[2]), job, "report")
    return _noted(spark, job, "report")


def _noted(spark: SparkSession, job: str, name: str) -> DataFrame:
    return spark.read.parquet(stored_path(job, name))


def erase_persons(spark: SparkSession, folder: str, persons: DataFrame, job: str, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Erase ``persons`` from the tables in ``folder`` and return the report, one row per table.

    Their customer rows go, their orders lose the customer, and their reviews the
    text.  ``job`` is the request's own folder: the same one takes up a stopped
    run, and a new request needs a new one.
    """
    report = find_erasures(spark, folder, persons, job)
    customers, orders = (_noted(spark, job, name) for name in ("customers", "orders"))

    def cleaned(name: str) -> DataFrame:
        rows = read_stored(spark, folder, name)
        if name == "customers":
            return rows.join(persons.distinct(), "customer_unique_id", "left_anti").select(rows.columns)
        keys, column, emptied = {"shop_orders": (customers, "customer_id", ("customer_id",)),
                                 "reviews": (orders, "order_id", ("review_comment_title", "review_comment_message"))}[name]
        marked = _marked(rows, keys, column)
        return marked.select(*(F.when(~F.col("erased"), F.col(c)).alias(c) if c in emptied else F.col(c) for c in rows.columns))
    for name in tables:
        write_table(cleaned(name), folder, name)
    return report
