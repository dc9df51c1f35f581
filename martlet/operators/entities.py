"""One row per order, customer record or line, resolved from raw rows.

Raw tables may repeat rows or hold conflicting versions of a key.  These
helpers resolve each key once, with deterministic choices (earliest time,
smallest id), so every analysis starts from the same entities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_facts(orders: DataFrame, *more: Column) -> DataFrame:
    """Per non-NULL ``order_id``: smallest customer, earliest purchase, approval,
    carrier hand-over and estimate, and latest delivery.

    Aggregates given as ``more`` come from the same pass over the orders.
    """
    return orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_purchase_timestamp").alias("purchase"),
        F.min("order_approved_at").alias("approved"),
        F.min("order_delivered_carrier_date").alias("carrier"),
        F.max("order_delivered_customer_date").alias("delivered"),
        F.min("order_estimated_delivery_date").alias("estimated"),
        *more,
    )


def customer_facts(customers: DataFrame) -> DataFrame:
    """Per non-NULL ``customer_id``: smallest state and smallest person id."""
    return customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state"),
        F.min("customer_unique_id").alias("customer_unique_id"),
    )


def distinct_lines(items: DataFrame) -> DataFrame:
    """Distinct full rows of order lines that name an order."""
    return items.where(F.col("order_id").isNotNull()).distinct()


def order_states(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order: its customer's state (NULL when the customer or state is unknown)."""
    return order_facts(orders).join(
        customer_facts(customers).select("customer_id", "customer_state"), "customer_id", "left"
    )


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the person who placed them; orders whose customer has no row are left out."""
    return order_facts(orders).join(
        customer_facts(customers).select("customer_id", "customer_unique_id"), "customer_id", "inner"
    ).where(F.col("customer_unique_id").isNotNull())
