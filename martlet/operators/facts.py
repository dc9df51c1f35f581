"""Order facts and the tables derived from them.

``order_metrics`` is the hub: customer statistics, monthly revenue and most
reports read it.  Lines are summed per ``order_id`` *before* the join with the
orders table.  Because every order row of an ``order_id`` joins the same lines,
a group's totals are the per-order line totals times the number of its order
rows, so the result equals join-then-aggregate while the join input shrinks to
one row per order and hot orders are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.money import MONEY_OUT, money, round_money, round_ratio, round_ratio_double
from martlet.functions.timecols import calendar_days, month_start, whole_days_between


def line_totals(items: DataFrame) -> DataFrame:
    """Per ``order_id``: exact price sum (NULL if no priced line) and non-NULL line ids."""
    return (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(money("price")).alias("_price_sum"),
            F.count("order_item_id").alias("_item_ids"),
        )
    )


def order_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order-level facts from the raw tables.

    One row per distinct (order_id, customer_id, order_status,
    order_purchase_timestamp) among orders that have lines.  ``total_value`` is
    the exact price sum rounded half away from zero to cents, ``items_count``
    the joined non-NULL line ids and ``delivery_days`` the calendar-day span from
    purchase to delivery (the smallest if a group's rows differ).
    """
    keyed = orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        calendar_days("order_purchase_timestamp", "order_delivered_customer_date").alias("_days"),
    )
    joined = keyed.join(line_totals(items), "order_id", "inner")
    return (
        joined.groupBy("order_id", "customer_id", "order_status", "order_purchase_timestamp")
        .agg(
            F.sum("_price_sum").alias("_value"),
            F.sum("_item_ids").alias("items_count"),
            F.min("_days").alias("delivery_days"),
        )
        .select(
            "order_id", "customer_id", "order_status", "order_purchase_timestamp",
            round_money(F.col("_value")).alias("total_value"),
            F.col("items_count").cast("bigint"),
            F.col("delivery_days").cast("int"),
        )
    )


def customer_stats(metrics: DataFrame, high: float = 500, mid: float = 100) -> DataFrame:
    """Per customer record: orders, lifetime value, mean delivery days and value segment."""
    agg = metrics.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_value").alias("_ltv"),
        F.sum("delivery_days").alias("_days"),
        F.count("delivery_days").alias("_days_n"),
    )
    ltv = round_money(F.col("_ltv"))
    return agg.select(
        "customer_id",
        F.col("total_orders").cast("bigint"),
        ltv.alias("lifetime_value"),
        round_ratio_double(F.col("_days"), F.col("_days_n"), 1).alias("avg_delivery_days"),
        F.when(ltv > F.lit(high), "high_value")
        .when(ltv > F.lit(mid), "mid_value")
        .otherwise("low_value")
        .alias("customer_segment"),
    )


def monthly_revenue(metrics: DataFrame) -> DataFrame:
    """Revenue, distinct customers and order rows per purchase month (NULL month first)."""
    return (
        metrics.groupBy(month_start("order_purchase_timestamp").alias("month"))
        .agg(
            F.sum("total_value").alias("_rev"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count(F.lit(1)).alias("total_orders"),
        )
        .select(
            "month",
            round_money(F.col("_rev")).alias("revenue"),
            F.col("unique_customers").cast("bigint"),
            F.col("total_orders").cast("bigint"),
        )
        .orderBy(F.col("month").asc_nulls_first())
    )


def mart_order_metrics(stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Order fact from the staged tables, grouped by whole elapsed delivery days as well."""
    keyed = stg_orders.select(
        "order_id", "customer_id", "order_status", "purchase_ts",
        whole_days_between("purchase_ts", "delivered_ts").alias("delivery_days"),
    )
    joined = keyed.join(line_totals(stg_items), "order_id", "inner")
    return (
        joined.groupBy("order_id", "customer_id", "order_status", "purchase_ts", "delivery_days")
        .agg(F.sum("_price_sum").alias("_value"), F.sum("_item_ids").alias("items_count"))
        .select(
            "order_id", "customer_id", "order_status", "purchase_ts",
            F.col("delivery_days").cast("int"),
            round_money(F.col("_value")).alias("total_value"),
            F.col("items_count").cast("bigint"),
        )
    )


def mart_delivery_quality(mart: DataFrame) -> DataFrame:
    """Per order status in the order mart: rows, mean elapsed days, mean order value."""
    return mean_by_status(mart).select(
        "order_status", "orders", "avg_delivery_days", "avg_order_value"
    )


def mean_by_status(metrics: DataFrame) -> DataFrame:
    """Per status: rows, mean non-NULL delivery days (1 dp), mean non-NULL value (2 dp)."""
    agg = metrics.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("delivery_days").alias("_days"),
        F.count("delivery_days").alias("_days_n"),
        F.sum(F.col("total_value") * 100).alias("_cents"),
        F.count("total_value").alias("_value_n"),
    )
    return agg.select(
        "order_status",
        F.col("orders").cast("bigint"),
        round_ratio_double(F.col("_days"), F.col("_days_n"), 1).alias("avg_delivery_days"),
        round_ratio(F.col("_cents"), F.col("_value_n") * 100, 2).cast(MONEY_OUT).alias("avg_order_value"),
    )
