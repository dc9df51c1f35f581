"""Tests declared on the staged models and the order mart.

A test returns its failing rows; it passes when there are none.  ``unique``
returns one row per repeated non-NULL value, ``not_null`` the NULL rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (model, column, test) for the nine declared model tests.
DECLARED_TESTS = (
    ("stg_orders", "order_id", "unique"),
    ("stg_orders", "order_id", "not_null"),
    ("stg_orders", "customer_id", "not_null"),
    ("stg_order_items", "order_id", "not_null"),
    ("stg_order_items", "product_id", "not_null"),
    ("stg_customers", "customer_id", "unique"),
    ("stg_customers", "customer_id", "not_null"),
    ("mart_order_metrics", "order_id", "unique"),
    ("mart_order_metrics", "order_id", "not_null"),
)


def test_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value of ``column`` occurring more than once: (value, occurrences)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def test_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows where ``column`` is NULL, all columns kept."""
    return df.where(F.col(column).isNull())


def _failures(df: DataFrame, tests: list[tuple[str, str]]) -> DataFrame:
    """(column_name, test, failures) of a model's tests, from one pass over it.

    Rows are counted per value of the column that must be unique, and the NULLs
    of all columns along with them.  Each further such column takes a pass more.
    """
    unique = [c for c, test in tests if test == "unique"]
    nulls = [c for c, test in tests if test == "not_null"]
    missing = [F.count_if(F.col(c).isNull()).alias(f"_null{i}") for i, c in enumerate(nulls)]
    per_value = df.groupBy(F.col(unique[0]).alias("_value") if unique else F.lit(None).alias("_value")).agg(F.count(F.lit(1)).alias("_n"), *missing)
    repeated = F.count_if(F.col("_value").isNotNull() & (F.col("_n") > 1))
    totals = per_value.agg(repeated.alias("_repeated"), *(F.coalesce(F.sum(f"_null{i}"), F.lit(0)).alias(f"_null{i}") for i in range(len(nulls))))
    row = lambda column, test, failures: F.struct(F.lit(column).alias("column_name"), F.lit(test).alias("test"), F.col(failures).alias("failures"))
    found = totals.select(F.inline(F.array(*(row(c, "unique", "_repeated") for c in unique[:1]),
                                           *(row(c, "not_null", f"_null{i}") for i, c in enumerate(nulls)))))
    return found if len(unique) < 2 else found.unionByName(_failures(df, [(c, "unique") for c in unique[1:]]))


def run_model_tests(models: dict[str, DataFrame], tests=DECLARED_TESTS) -> DataFrame:
    """Run each declared test: (model, column_name, test, failures, passed)."""
    per_model = [_failures(models[model], [(c, t) for m, c, t in tests if m == model]).select(
        F.lit(model).alias("model"), "column_name", "test", "failures", (F.col("failures") == 0).alias("passed"))
        for model in dict.fromkeys(m for m, _, _ in tests)]
    return reduce(DataFrame.unionByName, per_model)


def unique_failures(models: dict[str, DataFrame], tests) -> DataFrame:
    """Failing values of several uniqueness tests: (model, column_name, value, occurrences)."""
    out = None
    for model, column in tests:
        part = test_unique(models[model], column).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            F.col("value").cast("bigint"), F.col("occurrences").cast("bigint"),
        )
        out = part if out is None else out.unionByName(part)
    return out
