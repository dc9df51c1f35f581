"""Rule checks, suite validation, model tests and table profiles over the raw tables."""

from __future__ import annotations

import json
import logging
import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators import facts, model_checks, profiling, rules, staging
from martlet.session import scratch_path
from martlet.sources.schemas import RAW_TABLES
from martlet.sources.tables import read_stored, read_table, write_table

log = logging.getLogger(__name__)

SUITE_TABLES = ("shop_orders", "order_items", "customers")


def _tables(spark: SparkSession, data_dir: str, names=SUITE_TABLES) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def _rule_rows(spark, data_dir, rule_type: str, suites=rules.DEFAULT_SUITES, with_values=False) -> DataFrame:
    picked = []
    for s in suites:
        chosen = tuple(r for r in s.rules if r.type == rule_type)
        if chosen:
            picked.append(rules.Suite(s.name, s.table, chosen))
    return rules.validate_tables(_tables(spark, data_dir), picked, with_values)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_rows(spark, data_dir, rules.NOT_NULL).select(
        "table_name", "column_name", "element_count", "unexpected_count", "unexpected_percent", "success"
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_rows(spark, data_dir, rules.UNIQUE).select(
        "table_name", "column_name", "element_count", "missing_count", "unexpected_count",
        "unexpected_percent", "success",
    )


def check_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_rows(spark, data_dir, rules.IN_SET, with_values=True).select(
        "table_name", "column_name", "element_count", "missing_count", "unexpected_count",
        "unexpected_percent", "success", "unexpected_values",
    )


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_rows(spark, data_dir, rules.BETWEEN).select(
        "table_name", "column_name", "element_count", "missing_count", "unexpected_count",
        "unexpected_percent", "success",
    )


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_rows(spark, data_dir, rules.ROW_COUNT).select(
        "table_name",
        F.col("observed_value").cast("bigint").alias("observed_value"),
        F.col("min_value").cast("bigint").alias("min_value"),
        F.col("max_value").cast("bigint").alias("max_value"),
        "success",
    )


def check_unique_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule_rows(spark, data_dir, rules.UNIQUE_PROPORTION).select(
        "table_name", "column_name", "element_count", "missing_count", "observed_value", "success"
    )


def check_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    suite = rules.Suite("customers_format", "customers",
                        (rules.check_regex("customer_zip_code_prefix", rules.ZIP_PREFIX_PATTERN),))
    return rules.validate(read_table(spark, data_dir, "customers"), suite).select(
        "table_name", "column_name", "element_count", "missing_count", "unexpected_count",
        "unexpected_percent", "success",
    )


def validate_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.validate_tables(_tables(spark, data_dir)).select(*rules.RESULT_COLUMNS)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.summarize(rules.validate_tables(_tables(spark, data_dir)))


def _data_error(e: PySparkException | Py4JJavaError) -> str | None:
    """Spark's message if the rule or the data are at fault; None for anything else, such as a lost cluster."""
    cause = e.java_exception if isinstance(e, Py4JJavaError) else getattr(e, "_origin", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    text = str((cause.getMessage() if cause is not None else None) or e).splitlines()[0]
    # Spark's own messages start with their condition in brackets.
    at_fault = isinstance(e, AnalysisException) or text.startswith("[") or cause is not None and "PatternSyntax" in cause.getClass().getName()
    return text if at_fault else None


def stored_suites(spark: SparkSession, suite_dir: str) -> dict[str, list[rules.StoredRule]]:
    """Rules by suite name, from the JSON documents in a folder, one suite each."""
    documents = [json.loads(r.value) for r in spark.read.text(suite_dir, wholetext=True).collect()]
    return {d["name"]: [rules.StoredRule.from_document(e) for e in d["expectations"]] for d in documents}


def validate_stored_suites(tables: dict[str, DataFrame], suites: dict[str, list[rules.StoredRule]], bound: dict[str, str]) -> DataFrame:
    """One row per stored rule; ``bound`` names the table of each suite.

    All rules of a suite share one pass over the table.  Only if that pass fails
    does each rule run on its own, to find those at fault: they get an ``error``
    and no counts, and the others their results.
    """
    spark, rows = next(iter(tables.values())).sparkSession, []

    def evaluated(table: str, suite: str, some: list[rules.StoredRule]) -> list[tuple]:
        if not some:
            return []
        try:
            found = rules.validate(tables[table], rules.Suite(suite, table, tuple(s.rule for s in some))).collect()
            return [(table, suite, s.type, s.column, s.severity, r.element_count, None if s.rule.type == rules.NOT_NULL else r.missing_count,
                     r.unexpected_count, r.unexpected_percent, r.success, None) for s, r in zip(some, found)]
        except (PySparkException, Py4JJavaError) as e:
            error = _data_error(e)
            if error is None:
                raise
            if len(some) > 1:
                return [row for s in some for row in evaluated(table, suite, [s])]
            return [failed(table, suite, some[0], error)]

    def failed(table: str, suite: str, stated: rules.StoredRule, error: str) -> tuple:
        return (table, suite, stated.type, stated.column, stated.severity, None, None, None, None, False, error)

    for suite, stated in suites.items():
        rows += evaluated(bound[suite], suite, [s for s in stated if s.rule])
        rows += [failed(bound[suite], suite, s, s.error) for s in stated if not s.rule]
    return spark.createDataFrame(rows, "table_name string, suite string, rule string, column_name string, severity string, element_count bigint, "
                                       "missing_count bigint, unexpected_count bigint, unexpected_percent double, success boolean, error string")


def _checked(tables: dict[str, DataFrame], suite: rules.Suite) -> list[tuple]:
    """One row per rule of a suite; all failed, without counts, if the table cannot be checked."""
    try:
        return [tuple(r) for r in rules.validate(tables[suite.table], suite).select(*rules.RESULT_COLUMNS).collect()]
    except (PySparkException, Py4JJavaError) as e:
        if _data_error(e) is None:
            raise
        log.exception("table %s cannot be checked", suite.table)
        known = [{"table_name": suite.table, "suite": suite.name, "rule": r.type, "column_name": r.column,
                  "severity": r.severity, "success": False} for r in suite.rules]
        return [tuple(k.get(c) for c in rules.RESULT_COLUMNS) for k in known]


def run_validation(tables: dict[str, DataFrame], run_id: str, history_path: str,
                   summary_path: str, suites=rules.DEFAULT_SUITES) -> DataFrame:
    """Evaluate the suites, store the rows under ``run_id`` and write the verdict summary.

    The history is partitioned by ``run_id`` and written with dynamic partition
    overwrite, so storing a run id again replaces that run only.  Each table is
    checked on its own: one that cannot be read or lacks a column fails all its
    rules, and the results of the others are stored as usual.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = [row for suite in suites for row in _checked(tables, suite)]
    results = spark.createDataFrame(rows, T.StructType(rules.RESULT_SCHEMA.fields[:len(rules.RESULT_COLUMNS)])).select(
        F.lit(run_id).alias("run_id"), "*"
    )
    store_results(results, history_path)
    stored = read_results(results.sparkSession, history_path).where(F.col("run_id") == run_id)
    write_table(rules.summarize(stored.drop("run_id")), summary_path, run_id, key="run_id")
    return stored.select("run_id", *rules.RESULT_COLUMNS)


def store_results(results: DataFrame, history_path: str) -> None:
    """Keep a run's rule rows under its ``run_id``, replacing only that run's partition."""
    (results.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(history_path))


def read_results(spark: SparkSession, history_path: str) -> DataFrame:
    """All stored runs; a run id is text, whatever it looks like."""
    found = spark.read.parquet(history_path).schema
    typed = ", ".join(f"`{f.name}` {'string' if f.name == 'run_id' else f.dataType.simpleString()}" for f in found)
    return spark.read.schema(typed).parquet(history_path)


def validation_run(spark: SparkSession, data_dir: str, run_id: str = "run-1") -> DataFrame:
    base = scratch_path(spark, "validation")
    return run_validation(_tables(spark, data_dir), run_id,
                          os.path.join(base, "history"), os.path.join(base, "summary"))


def _models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    orders, items, customers = (read_table(spark, data_dir, n) for n in SUITE_TABLES)
    so, si = staging.stg_orders(orders), staging.stg_order_items(items)
    return {
        "stg_orders": so,
        "stg_order_items": si,
        "stg_customers": staging.stg_customers(customers),
        "mart_order_metrics": facts.mart_order_metrics(so, si),
    }


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_checks.run_model_tests(_models(spark, data_dir))


def test_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_checks.unique_failures(_models(spark, data_dir), [
        ("stg_orders", "order_id"), ("stg_customers", "customer_id"), ("mart_order_metrics", "order_id"),
    ])


def test_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staging.stg_orders(read_table(spark, data_dir, "shop_orders"))
    return model_checks.test_not_null(stg, "customer_id")


def _each_raw(spark, data_dir, fn) -> DataFrame:
    out = None
    for t in RAW_TABLES:
        part = fn(read_table(spark, data_dir, t), t)
        out = part if out is None else out.unionByName(part)
    return out


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_raw(spark, data_dir, profiling.column_profile)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_raw(spark, data_dir, profiling.approx_distinct_profile)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _each_raw(spark, data_dir, profiling.duplicate_rows_report)


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.referential_integrity(_tables(spark, data_dir, RAW_TABLES))


def write_quarantine(orders: DataFrame, folder: str) -> DataFrame:
    """Store clean and quarantined orders as two tables; return the quarantine read back."""
    clean, bad = profiling.quarantine_orders(orders)
    write_table(clean, folder, "clean")
    write_table(bad, folder, "quarantine")
    return read_stored(orders.sparkSession, folder, "quarantine")


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_quarantine(read_table(spark, data_dir, "shop_orders"), scratch_path(spark, "quarantine"))


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.order_timeline_violations(read_table(spark, data_dir, "shop_orders"))


# ---------------------------------------------------------------------------
# SQL statements of the same results.

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS element_count, "
    f"COUNT(*) - COUNT({c}) AS unexpected_count, "
    f"CASE WHEN COUNT(*) > 0 THEN (COUNT(*) - COUNT({c})) * 100.0 / COUNT(*) END AS unexpected_percent, "
    f"COUNT(*) = COUNT({c}) AS success FROM {t}"
    for t, c in [("shop_orders", "order_id"), ("shop_orders", "customer_id"),
                 ("shop_orders", "order_purchase_timestamp"), ("order_items", "order_id"),
                 ("order_items", "product_id"), ("order_items", "seller_id"),
                 ("customers", "customer_id"), ("customers", "customer_state")]
)

CHECK_UNIQUE_SQL = """
WITH d AS (SELECT COALESCE(SUM(n), 0) AS dup FROM (
  SELECT order_id, COUNT(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, COUNT(*) AS element_count,
       COUNT(*) - COUNT(order_id) AS missing_count, (SELECT dup FROM d) AS unexpected_count,
       CASE WHEN COUNT(order_id) > 0 THEN (SELECT dup FROM d) * 100.0 / COUNT(order_id) END AS unexpected_percent,
       (SELECT dup FROM d) = 0 AS success
FROM shop_orders"""

_BETWEEN = [("order_items", "price", 0, 10000), ("order_items", "freight_value", 0, 5000),
            ("customers", "customer_zip_code_prefix", 0, 99999)]
CHECK_BETWEEN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS element_count, "
    f"COUNT(*) - COUNT({c}) AS missing_count, "
    f"COUNT(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) AS unexpected_count, "
    f"CASE WHEN COUNT({c}) > 0 THEN COUNT(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) * 100.0 / COUNT({c}) END AS unexpected_percent, "
    f"COUNT(*) FILTER (WHERE {c} < {lo} OR {c} > {hi}) = 0 AS success FROM {t}"
    for t, c, lo, hi in _BETWEEN
)

CHECK_IN_SET_SQL = """
WITH bad AS (SELECT order_status FROM shop_orders WHERE order_status NOT IN
  ('delivered', 'shipped', 'canceled', 'processing', 'approved', 'invoiced', 'created', 'unavailable'))
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, COUNT(*) AS element_count,
       COUNT(*) - COUNT(order_status) AS missing_count, (SELECT COUNT(*) FROM bad) AS unexpected_count,
       CASE WHEN COUNT(order_status) > 0 THEN (SELECT COUNT(*) FROM bad) * 100.0 / COUNT(order_status) END AS unexpected_percent,
       (SELECT COUNT(*) FROM bad) = 0 AS success,
       (SELECT COALESCE(list_sort(list(DISTINCT order_status)), []) FROM bad) AS unexpected_values
FROM shop_orders"""

CHECK_ROW_COUNT_SQL = """
SELECT 'shop_orders' AS table_name, COUNT(*) AS observed_value, 90000 AS min_value, 120000 AS max_value,
       COUNT(*) BETWEEN 90000 AND 120000 AS success FROM shop_orders"""

CHECK_UNIQUE_PROPORTION_SQL = """
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, COUNT(*) AS element_count,
       COUNT(*) - COUNT(customer_unique_id) AS missing_count,
       CASE WHEN COUNT(customer_unique_id) > 0 THEN COUNT(DISTINCT customer_unique_id) / COUNT(customer_unique_id) END AS observed_value,
       COALESCE(COUNT(DISTINCT customer_unique_id) / NULLIF(COUNT(customer_unique_id), 0) >= 0.95, false) AS success
FROM customers"""

CHECK_REGEX_SQL = """
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, COUNT(*) AS element_count,
       COUNT(*) - COUNT(customer_zip_code_prefix) AS missing_count,
       COUNT(*) FILTER (WHERE NOT regexp_matches(CAST(customer_zip_code_prefix AS VARCHAR), '^[0-9]{4,5}$')) AS unexpected_count,
       CASE WHEN COUNT(customer_zip_code_prefix) > 0 THEN COUNT(*) FILTER (WHERE NOT regexp_matches(CAST(customer_zip_code_prefix AS VARCHAR), '^[0-9]{4,5}$')) * 100.0 / COUNT(customer_zip_code_prefix) END AS unexpected_percent,
       COUNT(*) FILTER (WHERE NOT regexp_matches(CAST(customer_zip_code_prefix AS VARCHAR), '^[0-9]{4,5}$')) = 0 AS success
FROM customers"""

TEST_NOT_NULL_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS purchase_ts,
       order_delivered_customer_date AS delivered_ts
FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NULL"""

ORDER_TIMELINE_VIOLATIONS_SQL = """
SELECT order_id, order_status, order_purchase_timestamp, v AS violations FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN order_approved_at < order_purchase_timestamp THEN 'approved_before_purchase' END,
    CASE WHEN order_delivered_carrier_date < order_approved_at THEN 'carrier_before_approval' END,
    CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN 'delivered_before_carrier' END,
    CASE WHEN order_delivered_customer_date < order_purchase_timestamp THEN 'delivered_before_purchase' END,
    CASE WHEN order_status = 'delivered' AND order_delivered_customer_date IS NULL THEN 'delivered_without_time' END,
    CASE WHEN order_delivered_customer_date IS NOT NULL AND order_status IS DISTINCT FROM 'delivered' THEN 'time_without_delivered' END
  ], lambda x: x IS NOT NULL)) AS v FROM shop_orders) WHERE len(v) > 0"""

DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS total_rows, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS extra_copies, "
    f"'{k}' AS key_column, "
    f"(SELECT COUNT(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) WHERE {k} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS conflicting_keys"
    for t, k in [("shop_orders", "order_id"), ("order_items", "order_id"), ("customers", "customer_id"),
                 ("products", "product_id"), ("sellers", "seller_id"), ("payments", "order_id"),
                 ("reviews", "review_id"), ("order_status_updates", "update_id")]
)

REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, '{pc}' AS parent_column, "
    f"COUNT({cc}) AS child_rows, "
    f"COUNT(*) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_rows, "
    f"COUNT(DISTINCT {cc}) FILTER (WHERE {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_keys, "
    f"COUNT(*) - COUNT({cc}) AS null_keys FROM {c}"
    for c, cc, p, pc in profiling.FOREIGN_KEYS
)

MODEL_TESTS_SQL = """
WITH so AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL),
si AS (SELECT * FROM order_items WHERE order_id IS NOT NULL AND price >= 0),
sc AS (SELECT * FROM customers WHERE customer_id IS NOT NULL),
mart AS (
  SELECT o.order_id FROM so o JOIN si i ON o.order_id = i.order_id
  GROUP BY o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
    CAST(trunc((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) AS INTEGER))
SELECT 'stg_orders' AS model, 'order_id' AS column_name, 'unique' AS test,
  (SELECT COUNT(*) FROM (SELECT order_id FROM so GROUP BY 1 HAVING COUNT(*) > 1)) AS failures
UNION ALL SELECT 'stg_orders', 'order_id', 'not_null', (SELECT COUNT(*) FROM so WHERE order_id IS NULL)
UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', (SELECT COUNT(*) FROM so WHERE customer_id IS NULL)
UNION ALL SELECT 'stg_order_items', 'order_id', 'not_null', (SELECT COUNT(*) FROM si WHERE order_id IS NULL)
UNION ALL SELECT 'stg_order_items', 'product_id', 'not_null', (SELECT COUNT(*) FROM si WHERE product_id IS NULL)
UNION ALL SELECT 'stg_customers', 'customer_id', 'unique',
  (SELECT COUNT(*) FROM (SELECT customer_id FROM sc GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', (SELECT COUNT(*) FROM sc WHERE customer_id IS NULL)
UNION ALL SELECT 'mart_order_metrics', 'order_id', 'unique',
  (SELECT COUNT(*) FROM (SELECT order_id FROM mart WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
UNION ALL SELECT 'mart_order_metrics', 'order_id', 'not_null', (SELECT COUNT(*) FROM mart WHERE order_id IS NULL)"""

MODEL_TESTS_SQL = f"SELECT *, failures = 0 AS passed FROM ({MODEL_TESTS_SQL})"
