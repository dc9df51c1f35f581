"""Reporting and dashboard datasets over the order facts.

Grand totals (shares of all rows or revenue) are summed over the finished groups,
one row per status or category, so the facts behind them are read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import MONEY_OUT, money, round_money, round_ratio, round_ratio_double
from martlet.functions.status import KNOWN_STATUSES
from martlet.functions.timecols import month_start
from martlet.operators.facts import mean_by_status


def _total(column: str) -> F.Column:
    """The sum over all rows of a report, which are few by then."""
    return F.sum(column).over(Window.partitionBy())


def _mean_money(total_cents: str, n: str) -> F.Column:
    return round_ratio(F.col(total_cents), F.col(n) * 100, 2).cast(MONEY_OUT)


def monthly_performance(metrics: DataFrame) -> DataFrame:
    """Per purchase month: distinct orders and customers, revenue, mean value and days."""
    agg = metrics.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("total_value").alias("_rev"),
        F.sum(F.col("total_value") * 100).alias("_cents"),
        F.count("total_value").alias("_n"),
        F.sum("delivery_days").alias("_days"),
        F.count("delivery_days").alias("_days_n"),
    )
    return agg.select(
        "month",
        F.col("total_orders").cast("bigint"),
        F.col("unique_customers").cast("bigint"),
        round_money(F.col("_rev")).alias("revenue"),
        _mean_money("_cents", "_n").alias("avg_order_value"),
        round_ratio_double(F.col("_days"), F.col("_days_n"), 1).alias("avg_delivery_days"),
    ).orderBy(F.col("month").asc_nulls_last())


def delivery_quality(metrics: DataFrame) -> DataFrame:
    """Per order status: rows, mean days and value, and share of all order rows."""
    by_status = mean_by_status(metrics)
    total = _total("orders")
    return by_status.select(
        "order_status", "orders", "avg_delivery_days", "avg_order_value",
        round_ratio_double(F.col("orders") * 100, total, 1).alias("pct_of_total"),
    ).orderBy(F.col("orders").desc(), F.col("order_status").asc_nulls_last())


def customer_segments(stats: DataFrame) -> DataFrame:
    """Per value segment: customers, mean lifetime value, mean orders, mean of day means."""
    agg = stats.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col("lifetime_value") * 100).alias("_cents"),
        F.count("lifetime_value").alias("_ltv_n"),
        F.sum("total_orders").alias("_orders"),
        # the day means are already rounded to tenths, so tenths are exact integers
        F.sum(F.round(F.col("avg_delivery_days") * 10).cast("bigint")).alias("_tenths"),
        F.count("avg_delivery_days").alias("_days_n"),
    )
    return agg.select(
        "customer_segment",
        F.col("customers").cast("bigint"),
        _mean_money("_cents", "_ltv_n").alias("avg_ltv"),
        round_ratio_double(F.col("_orders"), F.col("customers"), 1).alias("avg_orders"),
        round_ratio_double(F.col("_tenths"), F.col("_days_n") * 10, 1).alias("avg_delivery_days"),
    )


def _flag_count(cond: F.Column) -> F.Column:
    """Rows meeting ``cond``; NULL on an empty table, as a SQL ``SUM(CASE ...)`` gives."""
    return F.sum(F.when(cond, 1).otherwise(0))


def data_quality_summary(orders: DataFrame, statuses=KNOWN_STATUSES, table_name: str = "orders") -> DataFrame:
    """One row of data-quality counts over a raw orders table."""
    status = F.col("order_status")
    return orders.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count("order_id") - F.count_distinct("order_id")).alias("duplicate_ids"),
        _flag_count(F.col("customer_id").isNull()).alias("null_customer_ids"),
        _flag_count(F.col("order_purchase_timestamp").isNull()).alias("null_timestamps"),
        _flag_count(status.isNotNull() & ~status.isin(*statuses)).alias("invalid_statuses"),
    ).select(
        F.lit(table_name).alias("table_name"),
        *[F.col(c).cast("bigint") for c in
          ("total_rows", "duplicate_ids", "null_customer_ids", "null_timestamps", "invalid_statuses")],
    )


def category_performance(items: DataFrame, products: DataFrame, limit: int | None = 15) -> DataFrame:
    """Top product categories by line revenue, with orders, mean price and revenue share.

    Shares are of all categorized revenue, computed before the limit.  The
    products side is not forced into a broadcast: it grows with the catalogue,
    so adaptive execution decides from its measured size.
    """
    lines = items.select("order_id", "product_id", money("price").alias("_price"))
    named = products.where(F.col("product_category_name").isNotNull()).select(
        "product_id", "product_category_name"
    )
    agg = lines.join(named, "product_id", "inner").groupBy("product_category_name").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("_price").alias("_rev"),
        F.sum(F.col("_price") * 100).alias("_cents"),
        F.count("_price").alias("_n"),
    )
    total = _total("_rev")
    out = agg.select(
        "product_category_name",
        F.col("orders").cast("bigint"),
        round_money(F.col("_rev")).alias("revenue"),
        _mean_money("_cents", "_n").alias("avg_price"),
        round_ratio_double(F.col("_rev") * 10000, total * 100, 2).alias("revenue_share_pct"),
    ).orderBy(F.col("revenue").desc_nulls_last(), F.col("product_category_name").asc())
    return out.limit(limit) if limit is not None else out


def kpi_summary(metrics: DataFrame) -> DataFrame:
    """Dashboard tile: order rows, mean order value and mean calendar delivery days."""
    agg = metrics.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.col("total_value") * 100).alias("_cents"),
        F.count("total_value").alias("_n"),
        F.sum("delivery_days").alias("_days"),
        F.count("delivery_days").alias("_days_n"),
    )
    return agg.select(
        F.col("total_orders").cast("bigint"),
        _mean_money("_cents", "_n").alias("avg_order_value"),
        round_ratio_double(F.col("_days"), F.col("_days_n"), 1).alias("avg_delivery_days"),
    )


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Monthly revenue and customers with growth against the previous calendar month.

    The input has one row per month, so the ordered window holds as many rows
    as there are months in the data, a number bounded by the calendar.
    """
    m = monthly.where(F.col("month").isNotNull()).select("month", "revenue", "unique_customers")
    w = Window.orderBy("month")
    prev_month = F.lag("month").over(w)
    adjacent = prev_month == F.add_months(F.col("month").cast("date"), -1).cast("timestamp_ntz")
    prev_rev = F.when(adjacent, F.lag("revenue").over(w))
    prev_cust = F.when(adjacent, F.lag("unique_customers").over(w))
    with_prev = m.select("*", prev_rev.alias("_prev_rev"), prev_cust.alias("_prev_cust"))
    return with_prev.select(
        "month",
        "revenue",
        "unique_customers",
        round_ratio_double(
            (F.col("revenue") - F.col("_prev_rev")) * 10000, F.col("_prev_rev") * 100, 2
        ).alias("revenue_growth_pct"),
        round_ratio_double(
            (F.col("unique_customers") - F.col("_prev_cust")) * 100, F.col("_prev_cust"), 2
        ).alias("customer_growth_pct"),
    ).orderBy("month")
