"""Declarative data-quality rules and their evaluation.

A rule is data: a type, a column and arguments.  A suite is a named list of
rules bound to one table.  :func:`validate` evaluates a whole suite with one
fused aggregate over the table (every row-level rule shares the scan); each
uniqueness rule adds one ``groupBy`` on its column, folded in as a scalar
subquery.  The result has one row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.status import KNOWN_STATUSES

NOT_NULL = "not_null"
UNIQUE = "unique"
IN_SET = "in_set"
BETWEEN = "between"
ROW_COUNT = "row_count_between"
UNIQUE_PROPORTION = "unique_proportion_between"
REGEX = "regex"


@dataclass(frozen=True)
class Rule:
    type: str
    column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    values: tuple[str, ...] | None = None
    pattern: str | None = None
    severity: str = "critical"

    @staticmethod
    def from_dict(d: dict) -> "Rule":
        vals = d.get("values")
        return Rule(
            type=d["type"], column=d.get("column"), min_value=d.get("min_value"),
            max_value=d.get("max_value"), values=tuple(vals) if vals is not None else None,
            pattern=d.get("pattern"), severity=d.get("severity", "critical"),
        )


#: Names that stored rule documents use for the rule types.
DOCUMENT_TYPES = {
    "expect_column_values_to_not_be_null": NOT_NULL,
    "expect_column_values_to_be_unique": UNIQUE,
    "expect_column_values_to_be_in_set": IN_SET,
    "expect_column_values_to_be_between": BETWEEN,
    "expect_column_values_to_match_regex": REGEX,
    "expect_column_proportion_of_unique_values_to_be_between": UNIQUE_PROPORTION,
    "expect_table_row_count_to_be_between": ROW_COUNT,
}


@dataclass(frozen=True)
class StoredRule:
    """A rule as a document states it: the ``rule`` is None, with an ``error``, if it makes no sense."""

    type: str
    column: str | None
    severity: str
    rule: Rule | None = None
    error: str | None = None

    @staticmethod
    def from_document(entry: dict) -> "StoredRule":
        kwargs, name = entry.get("kwargs") or {}, str(entry.get("type"))
        stated = (name, kwargs.get("column"), entry.get("severity") or "critical")
        if name not in DOCUMENT_TYPES:
            return StoredRule(*stated, error=f"unknown rule type {name}")
        kind = DOCUMENT_TYPES[name]
        needed = [k for k, kinds in (("column", set(DOCUMENT_TYPES.values()) - {ROW_COUNT}), ("value_set", {IN_SET}), ("regex", {REGEX}))
                  if kind in kinds and kwargs.get(k) is None]
        if needed:
            return StoredRule(*stated, error=f"the rule states no {needed[0]}")
        return StoredRule(*stated, rule=Rule.from_dict({
            "type": kind, "column": kwargs.get("column"), "severity": stated[2], "values": kwargs.get("value_set"),
            "pattern": kwargs.get("regex"), "min_value": kwargs.get("min_value"), "max_value": kwargs.get("max_value")}))


@dataclass(frozen=True)
class Suite:
    name: str
    table: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)


def check_not_null(column: str) -> Rule:
    return Rule(NOT_NULL, column)


def check_unique(column: str) -> Rule:
    return Rule(UNIQUE, column)


def check_in_set(column: str, values) -> Rule:
    return Rule(IN_SET, column, values=tuple(values))


def check_between(column: str, min_value=None, max_value=None) -> Rule:
    return Rule(BETWEEN, column, min_value=min_value, max_value=max_value)


def check_row_count(min_value=None, max_value=None) -> Rule:
    return Rule(ROW_COUNT, None, min_value=min_value, max_value=max_value)


def check_unique_proportion(column: str, min_value=None, max_value=None) -> Rule:
    return Rule(UNIQUE_PROPORTION, column, min_value=min_value, max_value=max_value)


def check_regex(column: str, pattern: str) -> Rule:
    return Rule(REGEX, column, pattern=pattern)


# The three stored suites: checks on the raw orders, order lines and customers.
ORDERS_SUITE = Suite("orders_suite", "shop_orders", (
    check_not_null("order_id"),
    check_unique("order_id"),
    check_not_null("customer_id"),
    check_not_null("order_purchase_timestamp"),
    check_in_set("order_status", KNOWN_STATUSES),
    check_row_count(90_000, 120_000),
))
ORDER_ITEMS_SUITE = Suite("order_items_suite", "order_items", (
    check_not_null("order_id"),
    check_not_null("product_id"),
    check_not_null("seller_id"),
    check_between("price", 0, 10_000),
    check_between("freight_value", 0, 5_000),
))
CUSTOMERS_SUITE = Suite("customers_suite", "customers", (
    check_not_null("customer_id"),
    check_unique_proportion("customer_unique_id", min_value=0.95),
    check_not_null("customer_state"),
    check_between("customer_zip_code_prefix", 0, 99_999),
))
DEFAULT_SUITES: tuple[Suite, ...] = (ORDERS_SUITE, ORDER_ITEMS_SUITE, CUSTOMERS_SUITE)

# Postal prefixes written as four or five plain digits.
ZIP_PREFIX_PATTERN = "^[0-9]{4,5}$"

RESULT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("suite", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("missing_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("unexpected_percent", T.DoubleType()),
    T.StructField("observed_value", T.DoubleType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("unexpected_values", T.ArrayType(T.StringType())),
])
RESULT_COLUMNS = [f.name for f in RESULT_SCHEMA.fields[:11]]


def _outside(rule: Rule, c: Column) -> Column:
    """Row-level failure condition for a non-NULL value (NULL rows never fail)."""
    if rule.type == IN_SET:
        return c.isNotNull() & ~c.isin(*rule.values)
    if rule.type == BETWEEN:
        bad = F.lit(False)
        if rule.min_value is not None:
            bad = bad | (c < F.lit(rule.min_value))
        if rule.max_value is not None:
            bad = bad | (c > F.lit(rule.max_value))
        return c.isNotNull() & bad
    if rule.type == REGEX:
        return c.isNotNull() & ~c.cast("string").rlike(rule.pattern)
    raise ValueError(rule.type)


def _pct(count: Column, of: Column) -> Column:
    return F.when(of > 0, count * 100.0 / of)


def _dup_rows(df: DataFrame, column: str) -> Column:
    """Rows whose non-NULL value of ``column`` occurs more than once, as a scalar."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()


def _unexpected_values(df: DataFrame, rule: Rule) -> Column:
    """Distinct failing values, sorted, as a scalar array (distinct is computed distributed)."""
    c = F.col(rule.column)
    bad = df.where(_outside(rule, c)).select(c.cast("string").alias("v")).distinct()
    return bad.agg(F.array_sort(F.collect_list("v"))).scalar()


def validate(df: DataFrame, suite: Suite, with_values: bool = False) -> DataFrame:
    """Evaluate every rule of ``suite`` over the whole of ``df``; one row per rule."""
    aggs: dict[str, Column] = {"_rows": F.count(F.lit(1))}
    for i, r in enumerate(suite.rules):
        if r.column is None:
            continue
        c = F.col(r.column)
        aggs[f"_nn{i}"] = F.count(c)
        if r.type in (IN_SET, BETWEEN, REGEX):
            aggs[f"_bad{i}"] = F.count_if(_outside(r, c))
        elif r.type == UNIQUE_PROPORTION:
            aggs[f"_distinct{i}"] = F.count_distinct(c)
    wide = df.agg(*[v.alias(k) for k, v in aggs.items()])

    rows = []
    rows_n = F.col("_rows")
    for i, r in enumerate(suite.rules):
        nn = F.col(f"_nn{i}") if r.column is not None else None
        null = F.lit(None)
        element = rows_n
        missing = (rows_n - nn) if nn is not None else null
        unexpected, pct, observed, success = null, null, null, null
        values = F.lit(None).cast("array<string>")
        if r.type == NOT_NULL:
            unexpected = rows_n - nn
            pct = _pct(unexpected, rows_n)
            missing = null
        elif r.type == UNIQUE:
            unexpected = _dup_rows(df, r.column)
            pct = _pct(unexpected, nn)
        elif r.type in (IN_SET, BETWEEN, REGEX):
            unexpected = F.col(f"_bad{i}")
            pct = _pct(unexpected, nn)
            if with_values and r.type == IN_SET:
                values = _unexpected_values(df, r)
        elif r.type == UNIQUE_PROPORTION:
            observed = F.when(nn > 0, F.col(f"_distinct{i}") / nn)
            ok = observed.isNotNull()
            if r.min_value is not None:
                ok = ok & (observed >= F.lit(r.min_value))
            if r.max_value is not None:
                ok = ok & (observed <= F.lit(r.max_value))
            success = F.coalesce(ok, F.lit(False))
        elif r.type == ROW_COUNT:
            element, missing = null, null
            observed = rows_n.cast("double")
            ok = F.lit(True)
            if r.min_value is not None:
                ok = ok & (rows_n >= F.lit(r.min_value))
            if r.max_value is not None:
                ok = ok & (rows_n <= F.lit(r.max_value))
            success = ok
        else:
            raise ValueError(f"unknown rule type {r.type}")
        if success is null:
            success = unexpected == 0
        rows.append(F.struct(
            F.lit(suite.table).alias("table_name"),
            F.lit(suite.name).alias("suite"),
            F.lit(r.type).alias("rule"),
            F.lit(r.column).cast("string").alias("column_name"),
            F.lit(r.severity).alias("severity"),
            element.cast("bigint").alias("element_count"),
            missing.cast("bigint").alias("missing_count"),
            unexpected.cast("bigint").alias("unexpected_count"),
            pct.cast("double").alias("unexpected_percent"),
            observed.cast("double").alias("observed_value"),
            success.cast("boolean").alias("success"),
            F.lit(r.min_value).cast("double").alias("min_value"),
            F.lit(r.max_value).cast("double").alias("max_value"),
            values.alias("unexpected_values"),
        ))
    return wide.select(F.inline(F.array(*rows)))


def validate_tables(tables: dict[str, DataFrame], suites=DEFAULT_SUITES, with_values: bool = False) -> DataFrame:
    """Evaluate each suite on its table, in one plan; a failed rule does not stop the others."""
    out = None
    for s in suites:
        part = validate(tables[s.table], s, with_values)
        out = part if out is None else out.unionByName(part)
    return out


def summarize(results: DataFrame) -> DataFrame:
    """Verdict per table, and how many tables passed (repeated on every row)."""
    per_table = results.groupBy("table_name", "suite").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count_if(~F.col("success")).alias("failed_rules"),
        F.bool_and("success").alias("success"),
    )
    tables = Window.partitionBy()  # one row per table, whatever their size
    failed = F.collect_list(F.when(~F.col("success"), F.col("table_name"))).over(tables)
    return per_table.select(
        "table_name", "suite",
        F.col("rules").cast("bigint"), F.col("failed_rules").cast("bigint"), "success",
        F.count_if("success").over(tables).cast("bigint").alias("tables_passed"),
        F.count(F.lit(1)).over(tables).cast("bigint").alias("tables_total"),
        F.array_sort(failed).alias("failed_tables"),
    )
