"""Order-status vocabulary used by rules, reports and the status feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight order statuses the marketplace emits, exactly as written.
KNOWN_STATUSES = (
    "delivered", "shipped", "canceled", "processing",
    "approved", "invoiced", "created", "unavailable",
)

# Statuses after which an order does not change any more.
FINAL_STATUSES = ("delivered", "canceled", "unavailable")

# Position of each status in the fulfilment life cycle; any other text is 0.
STATUS_STAGES = {
    "created": 1,
    "approved": 2,
    "invoiced": 3,
    "processing": 3,
    "shipped": 4,
    "delivered": 5,
    "canceled": 5,
    "unavailable": 5,
}


def status_stage(col: Column | str) -> Column:
    """Life-cycle stage of a status text (exact match; other text and NULL give 0)."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.lit(0)
    for name, stage in STATUS_STAGES.items():
        expr = F.when(c == name, F.lit(stage)).otherwise(expr)
    return expr
