"""Approximate and threshold summaries that stay one pass and combine map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.timecols import MICROS_PER_HOUR, micros_between
from martlet.operators.entities import order_states


def delivery_time_quantiles(orders: DataFrame, customers: DataFrame,
                            quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of elapsed delivery hours per customer state.

    ``percentile_approx`` keeps a mergeable sketch per state, so a state holding
    a third of all orders is still summarised map-side.
    """
    facts = order_states(orders, customers).where(
        F.col("purchase").isNotNull() & F.col("delivered").isNotNull()
    )
    hours = micros_between("purchase", "delivered") / F.lit(MICROS_PER_HOUR)
    agg = facts.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile_approx(hours, list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(
        "customer_state", "orders",
        *[F.col("_q")[i].cast("double").alias(f"p{int(round(q * 100))}") for i, q in enumerate(quantiles)],
    )


def heavy_hitter_products(items: DataFrame, share: float = 0.005) -> DataFrame:
    """Products holding at least ``share`` of all lines that name a product.

    Counts are exact (a partial count per task, then per product); the total is
    a scalar subquery, so no group ever gathers the lines of one product.
    """
    named = items.where(F.col("product_id").isNotNull())
    total = named.agg(F.count(F.lit(1))).scalar()
    counts = named.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= total * F.lit(share)).select(
        "product_id", F.col("approx_lines").cast("bigint")
    )
