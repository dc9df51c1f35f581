"""Table profiles, duplicate reports, referential integrity and row-level checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.status import KNOWN_STATUSES


def _as_text(field: T.StructField, c: Column) -> Column:
    """A column value rendered as text for a profile."""
    if isinstance(field.dataType, (T.TimestampNTZType, T.TimestampType)):
        return c.cast("timestamp_ntz").cast("string")
    return c.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, exact distinct non-NULL values, smallest and largest value.

    Each column is profiled on its own: the scan reads that column only, values
    are counted per distinct value map-side, and only distinct values cross the
    shuffle.  This avoids expanding every row once per column, which a single
    aggregate with many exact distinct counts would do.
    """
    parts = []
    for f in df.schema.fields:
        values = df.groupBy(F.col(f.name).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        one = values.agg(
            F.sum("_n").alias("_rows"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).alias("_nulls"),
            F.count("_v").alias("_distinct"),
            F.min("_v").alias("_min"),
            F.max("_v").alias("_max"),
        )
        parts.append(one.select(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
            F.col("_nulls").cast("bigint").alias("null_count"),
            F.col("_distinct").cast("bigint").alias("distinct_count"),
            _as_text(f, F.col("_min")).alias("min_value"),
            _as_text(f, F.col("_max")).alias("max_value"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Per column: rows, NULLs and a HyperLogLog++ estimate of distinct values, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs += [F.count(c).alias(f"_nn{i}"), F.approx_count_distinct(c, rsd).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.col("_rows").cast("bigint").alias("row_count"),
            (F.col("_rows") - F.col(f"_nn{i}")).cast("bigint").alias("null_count"),
            F.col(f"_d{i}").cast("bigint").alias("approx_distinct"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.inline(F.array(*rows)))


def duplicate_rows_report(df: DataFrame, table_name: str) -> DataFrame:
    """Exact repeats and keys (first column) that carry conflicting row versions.

    Rows are counted per distinct full row first (map-side combined), so a row
    repeated a million times costs one row after the first shuffle.
    """
    key = df.columns[0]
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    conflicting = (
        versions.where(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("_versions"))
        .where(F.col("_versions") > 1)
        .agg(F.count(F.lit(1)))
        .scalar()
    )
    return versions.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.col("total_rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("total_rows") - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
        F.lit(key).alias("key_column"),
        conflicting.cast("bigint").alias("conflicting_keys"),
    )


def orphans(child: DataFrame, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: child rows with a key, rows and distinct keys with no parent, NULL keys.

    The child is first counted per key (combined map-side), so hot keys cost one
    row each before the anti-join against the parent's distinct keys.
    """
    per_key = child.groupBy(F.col(child_column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parent_keys = parent.where(F.col(parent_column).isNotNull()).select(
        F.col(parent_column).alias("_k")
    ).distinct()
    missing = per_key.where(F.col("_k").isNotNull()).join(parent_keys, "_k", "left_anti")
    orphan_rows = missing.agg(F.coalesce(F.sum("_n"), F.lit(0))).scalar()
    orphan_keys = missing.agg(F.count(F.lit(1))).scalar()
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull(), F.col("_n"))), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
    ).select(
        F.col("child_rows").cast("bigint"),
        orphan_rows.cast("bigint").alias("orphan_rows"),
        orphan_keys.cast("bigint").alias("orphan_keys"),
        F.col("null_keys").cast("bigint"),
    )


# Foreign keys among the raw tables: (child, column, parent, column).
FOREIGN_KEYS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("reviews", "order_id", "shop_orders", "order_id"),
    ("order_status_updates", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)


def referential_integrity(tables: dict[str, DataFrame], links=FOREIGN_KEYS) -> DataFrame:
    out = None
    for child, ccol, parent, pcol in links:
        part = orphans(tables[child], ccol, tables[parent], pcol).select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"), "*",
        )
        out = part if out is None else out.unionByName(part)
    return out


def _names_of(checks: list[tuple[str, Column]]) -> Column:
    """Sorted names of the checks whose condition holds (NULL conditions do not)."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def quarantine_orders(orders: DataFrame, statuses=KNOWN_STATUSES) -> tuple[DataFrame, DataFrame]:
    """Split raw orders into (clean rows, quarantined rows with sorted ``reasons``).

    Repeated ids are found by counting rows per ``order_id`` (combined map-side)
    and joining the repeated ids back; adaptive execution splits a hot id.
    """
    repeated = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("order_id", F.lit(True).alias("_repeated"))
    )
    tagged = orders.join(repeated, "order_id", "left").select(
        *orders.columns,
        _names_of([
            ("duplicate_order_id", F.coalesce(F.col("_repeated"), F.lit(False))),
            ("invalid_status", F.col("order_status").isNotNull() & ~F.col("order_status").isin(*statuses)),
            ("null_customer_id", F.col("customer_id").isNull()),
            ("null_order_id", F.col("order_id").isNull()),
            ("null_purchase_time", F.col("order_purchase_timestamp").isNull()),
        ]).alias("reasons"),
    )
    clean = tagged.where(F.size("reasons") == 0).select(*orders.columns)
    bad = tagged.where(F.size("reasons") > 0)
    return clean, bad


def order_timeline_violations(orders: DataFrame) -> DataFrame:
    """Raw order rows whose fulfilment times contradict each other or the status."""
    purchase = F.col("order_purchase_timestamp")
    approved = F.col("order_approved_at")
    carrier = F.col("order_delivered_carrier_date")
    delivered = F.col("order_delivered_customer_date")
    is_delivered = F.coalesce(F.col("order_status") == "delivered", F.lit(False))
    checks = [
        ("approved_before_purchase", approved < purchase),
        ("carrier_before_approval", carrier < approved),
        ("delivered_before_carrier", delivered < carrier),
        ("delivered_before_purchase", delivered < purchase),
        ("delivered_without_time", is_delivered & delivered.isNull()),
        ("time_without_delivered", delivered.isNotNull() & ~is_delivered),
    ]
    tagged = orders.select(
        "order_id", "order_status", "order_purchase_timestamp", _names_of(checks).alias("violations")
    )
    return tagged.where(F.size("violations") > 0)
