"""Reproducible stratified sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.entities import order_states


def sample_orders_by_state(orders: DataFrame, customers: DataFrame, fraction: float = 0.01,
                           seed: int = 42, resolution: int = 1_000_000) -> DataFrame:
    """About ``fraction`` of the orders of every customer state, chosen by a seeded hash.

    Each order is kept independently when the hash of (seed, order_id) falls
    below the fraction, so every stratum gets a binomial share, the choice does
    not depend on partitioning or run order, and no stratum is ever gathered.
    """
    states = order_states(orders, customers).select("order_id", "customer_state")
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(resolution))
    return states.where(u < F.lit(int(round(fraction * resolution))))
