"""Batch jobs that write tables: the nightly transform, the model build, view
publishing, the load job and the end-to-end daily refresh.

Every write replaces its table, so a rerun after a stop reaches the same final
state.  Intermediate results that feed later steps are written once and read
back, which both reuses them and cuts their lineage.
"""

from __future__ import annotations

import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.operators import facts, model_checks, reports, staging
from martlet.plans.quality import run_validation
from martlet.session import scratch_path
from martlet.sources.csv import ingest
from martlet.sources.schemas import LOADED_TABLES
from martlet.sources.tables import at_path, follow, read_stored, read_table, stored_path, table_path, write_table

log = logging.getLogger(__name__)


def _written(df: DataFrame, folder: str, name: str) -> tuple[DataFrame, int]:
    """``df`` stored as ``name`` and read back, with its number of rows."""
    count = write_table(df, folder, name)
    return read_stored(df.sparkSession, folder, name), count


def run_transforms(orders: DataFrame, items: DataFrame, target_dir: str) -> DataFrame:
    """Compute order metrics once, then write order_metrics, customer_stats, monthly_revenue.

    Errors propagate: a failed step fails the run.  Returns (table_name, row_count).
    """
    metrics, n = _written(facts.order_metrics(orders, items), target_dir, "order_metrics")
    counts = [("order_metrics", n), ("customer_stats", write_table(facts.customer_stats(metrics), target_dir, "customer_stats")),
              ("monthly_revenue", write_table(facts.monthly_revenue(metrics), target_dir, "monthly_revenue"))]
    return orders.sparkSession.createDataFrame(counts, "table_name string, row_count bigint")


def _staging_views(spark: SparkSession, raw: dict[str, str]) -> None:
    """Register the staging models over the raw tables' paths, so that they follow later loads."""
    for name, query in staging.MODELS.items():
        follow(spark, name, query.format(**{table: at_path(path) for table, path in raw.items()}))


def build_marts(spark: SparkSession, raw: dict[str, str], target_dir: str) -> DataFrame:
    """Register the three staging views, then write the order mart and the delivery mart from it.

    ``raw`` names the paths of ``shop_orders``, ``order_items`` and ``customers``.
    Returns (model_name, kind, row_count).  A view's rows are counted only when its
    line of the report is read, so a caller that needs the tables' counts scans no view.
    """
    _staging_views(spark, raw)
    mart, n = _written(facts.mart_order_metrics(spark.table("stg_orders"), spark.table("stg_order_items")), target_dir, "mart_order_metrics")
    tables = [("mart_order_metrics", "table", n),
              ("mart_delivery_quality", "table", write_table(facts.mart_delivery_quality(mart), target_dir, "mart_delivery_quality"))]
    views = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model_name"), F.lit("view").alias("kind"), "row_count")
             for name in staging.MODELS]
    return reduce(DataFrame.unionByName, (*views, spark.createDataFrame(tables, "model_name string, kind string, row_count bigint")))


def publish_views(spark: SparkSession, raw: dict[str, str], target_dir: str) -> DataFrame:
    """Register raw tables, staging models and the five reports by name; return rows per name.

    Raw and staging views follow the tables at the paths in ``raw``.  Reports are
    stored in ``target_dir``, from one pass over the order metrics, and their
    views show the last stored ones: publish again after a load.
    """
    for name, path in raw.items():
        follow(spark, name, path)
    _staging_views(spark, raw)
    orders, items, customers, products = (spark.table(n) for n in ("shop_orders", "order_items", "customers", "products"))
    metrics, _ = _written(facts.order_metrics(orders, items), target_dir, "order_metrics")
    published = {
        "v_monthly_performance": reports.monthly_performance(metrics),
        "v_delivery_quality": reports.delivery_quality(metrics),
        "v_customer_segments": reports.customer_segments(facts.customer_stats(metrics)),
        "v_data_quality_summary": reports.data_quality_summary(orders),
        "v_category_performance": reports.category_performance(items, products),
    }
    counts = [(name, spark.table(name).count()) for name in (*raw, *staging.MODELS)]
    for name, report in published.items():
        counts.append((name, write_table(report, target_dir, name)))
        follow(spark, name, stored_path(target_dir, name))
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def redeliver(spark: SparkSession, manifest: dict[str, str], source_dir: str, target_dir: str, views: dict[str, str]) -> DataFrame:
    """Load a new delivery over stored tables and report what their ``views`` (table -> view) show afterwards.

    ``null_cells`` counts the NULLs in number and time columns, where a delivery
    that lost values shows first.
    """
    report = ingest(spark, manifest, source_dir, target_dir)

    def shown(table: str, view: str) -> DataFrame:
        rows = spark.table(view)
        missing = [F.count_if(F.col(f.name).isNull()) for f in rows.schema if not isinstance(f.dataType, T.StringType)]
        return rows.agg(F.count(F.lit(1)).alias("row_count"), sum(missing, F.lit(0)).cast("bigint").alias("null_cells")).select(
            F.lit(table).alias("table_name"), "*")
    contents = reduce(DataFrame.unionByName, (shown(*item) for item in views.items()))
    return report.drop("row_count").join(contents, "table_name").select("table_name", "status", "row_count", "null_cells", "error")


#: Raw tables that the model build reads.
MART_TABLES = ("shop_orders", "order_items", "customers")
STAGES = ("raw_csv_ingest", "nightly_transform", "validation_run", "marts_build", "model_tests")


def daily_refresh(spark: SparkSession, manifest: dict[str, str], source_dir: str, work_dir: str,
                  run_id: str = "daily") -> DataFrame:
    """Load, transform, validate, build and test, in that order; report each stage.

    A stage that raises is 'failed' and the later ones 'skipped'.  Failed rules
    or model tests are results, not stage failures.  Every stage replaces what
    it writes, so restarting after a stop gives the same tables and report.
    """
    raw_dir = os.path.join(work_dir, "raw")
    out_dir = os.path.join(work_dir, "tables")

    def load() -> int:
        report = ingest(spark, manifest, source_dir, raw_dir)
        return int(report.agg(F.coalesce(F.sum("row_count"), F.lit(0))).first()[0])

    def raw(name: str) -> DataFrame:
        return read_stored(spark, raw_dir, name)

    def transform() -> int:
        counts = run_transforms(raw("shop_orders"), raw("order_items"), out_dir)
        return int(counts.agg(F.sum("row_count")).first()[0])

    def validate() -> int:
        tables = {n: raw(n) for n in ("shop_orders", "order_items", "customers")}
        results = run_validation(tables, run_id, os.path.join(out_dir, "validation_history"),
                                 os.path.join(out_dir, "validation_summary"))
        return results.count()

    def marts() -> int:
        report = build_marts(spark, {n: stored_path(raw_dir, n) for n in MART_TABLES}, out_dir)
        return int(report.where(F.col("kind") == "table").agg(F.sum("row_count")).first()[0])

    def tests() -> int:
        models = {n: spark.table(n) for n in ("stg_orders", "stg_order_items", "stg_customers")}
        models["mart_order_metrics"] = read_stored(spark, out_dir, "mart_order_metrics")
        return model_checks.run_model_tests(models).count()

    steps = dict(zip(STAGES, (load, transform, validate, marts, tests)))
    rows, failed = [], False
    for stage, fn in steps.items():
        if failed:
            rows.append((stage, "skipped", None))
            continue
        try:
            rows.append((stage, "ok", fn()))
        except Exception:
            log.exception("stage %s failed", stage)
            failed = True
            rows.append((stage, "failed", None))
    return spark.createDataFrame(rows, "stage string, status string, rows bigint")


# -- the same jobs over a folder of stored raw tables ----------------------------

def nightly_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "shop_orders")
    items = read_table(spark, data_dir, "order_items")
    return run_transforms(orders, items, scratch_path(spark, "nightly"))


def marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_marts(spark, {n: table_path(data_dir, n) for n in MART_TABLES}, scratch_path(spark, "marts"))


def publish_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_views(spark, {n: table_path(data_dir, n) for n in (*MART_TABLES, "products")}, scratch_path(spark, "views"))


LOAD_MANIFEST = {t: f"{t}.csv" for t in LOADED_TABLES}
