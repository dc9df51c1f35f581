"""CSV reads, manifest loads and the batch jobs over stored tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.plans import core, jobs
from martlet.sources.csv import ingest, read_csv
from martlet.sources.schemas import RAW_SCHEMAS
from martlet.sources.tables import follow, read_stored, stored_path, write_table

# Made-up review export for the test: quoted CR LF break, doubled quotes, an
# empty cell (NULL), a quoted empty string, blank-only text and an emoji.
REVIEWS_CSV = (
    "review_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp\r\n"
    '1,10,5,,"line one\r\nline two, with comma",2023-01-02 00:00:00,2023-01-03 10:11:12\r\n'
    '2,11,1,"say ""hi""","   ",2023-01-02 00:00:00,\r\n'
    '2,11,1,"say ""hi""","   ",2023-01-02 00:00:00,\r\n'
    '3,12,4,"","café 👍",2023-01-04 00:00:00,2023-01-05 00:00:00\r\n'
)


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_csv_records_not_lines(spark):
    folder = tempfile.mkdtemp(prefix="martlet-csv-")
    path = _write(folder, "reviews.csv", REVIEWS_CSV)
    rows = read_csv(spark, path, RAW_SCHEMAS["reviews"], line_sep="\r\n").orderBy("review_id").collect()
    lf = _write(folder, "reviews_lf.csv", REVIEWS_CSV.replace(",\r\n", ",\n").replace(":00\r\n", ":00\n")
                .replace(":12\r\n", ":12\n"))
    assert [tuple(r) for r in read_csv(spark, lf, RAW_SCHEMAS["reviews"]).orderBy("review_id").collect()] == \
        [tuple(r) for r in rows]
    assert len(rows) == 4
    assert rows[0].review_comment_message == "line one\r\nline two, with comma"
    assert rows[0].review_comment_title is None
    assert rows[1].review_comment_title == 'say "hi"' and rows[1].review_comment_message == "   "
    assert rows[1].review_answer_timestamp is None
    # a quoted empty string reads like an empty cell: NULL
    assert rows[3].review_comment_title is None and rows[3].review_comment_message == "café 👍"


def test_ingest_reports_missing_and_failed_and_reruns(spark):
    folder = tempfile.mkdtemp(prefix="martlet-ingest-")
    _write(folder, "reviews.csv", REVIEWS_CSV)
    # a made-up unparseable export: text where a number is declared
    _write(folder, "sellers.csv", "seller_id,seller_zip_code_prefix,seller_city,seller_state\r\nabc,1,x,SP\r\n")
    manifest = {"reviews": "reviews.csv", "sellers": "sellers.csv", "payments": "payments.csv"}
    target = os.path.join(folder, "tables")
    first = {r.table_name: r for r in ingest(spark, manifest, folder, target, line_sep="\r\n").collect()}
    assert first["reviews"].status == "loaded" and first["reviews"].row_count == 4
    assert first["sellers"].status == "failed" and first["sellers"].error
    assert first["payments"].status == "missing" and first["payments"].row_count is None
    again = {r.table_name: tuple(r) for r in ingest(spark, manifest, folder, target, line_sep="\r\n").collect()}
    assert again["reviews"] == tuple(first["reviews"])
    assert read_stored(spark, target, "reviews").count() == 4


def test_nightly_transform_writes_the_three_tables(spark, odd_dir):
    report = [tuple(r) for r in jobs.nightly_transform(spark, odd_dir).collect()]
    assert [r[0] for r in report] == ["order_metrics", "customer_stats", "monthly_revenue"]
    assert report[0][1] == core.order_metrics(spark, odd_dir).count()
    assert report[2][1] == core.monthly_revenue(spark, odd_dir).count()


def test_marts_build_and_views(spark, odd_dir):
    report = {r.model_name: r for r in jobs.marts_build(spark, odd_dir).collect()}
    assert report["mart_order_metrics"].kind == "table"
    assert report["mart_order_metrics"].row_count == core.mart_order_metrics(spark, odd_dir).count()
    views = {r.view_name: r.row_count for r in jobs.publish_views_job(spark, odd_dir).collect()}
    assert len(views) == 12
    assert views["v_category_performance"] <= 15
    assert spark.table("v_monthly_performance").count() == views["v_monthly_performance"]


def test_marts_report_scans_no_view_for_the_tables_counts(spark, tmp_path):
    folder = str(tmp_path)
    order = lambda i, status: (i, 1, status, *[None] * 5)
    write_table(spark.createDataFrame([order(1, "delivered"), order(1, "delivered"), order(2, None), order(None, "created")], RAW_SCHEMAS["shop_orders"]), folder, "shop_orders")
    write_table(spark.createDataFrame([(1, 1, 5, 5, None, 2.5, 0.5), (2, 1, 5, 5, None, None, 0.5)], RAW_SCHEMAS["order_items"]), folder, "order_items")
    write_table(spark.createDataFrame([], RAW_SCHEMAS["customers"]), folder, "customers")
    report = jobs.build_marts(spark, {n: stored_path(folder, n) for n in jobs.MART_TABLES}, str(tmp_path / "marts"))
    assert [tuple(r) for r in report.collect()] == [
        ("stg_orders", "view", 3), ("stg_order_items", "view", 1), ("stg_customers", "view", 0),
        ("mart_order_metrics", "table", 1), ("mart_delivery_quality", "table", 1)]
    scans = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("parquet")
    assert scans(report) == 3
    assert scans(report.where("kind = 'table'")) == 0


def test_reordered_header_and_failed_reload(spark, tmp_path):
    source, target = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    (source / "t.csv").write_text("b,a\n7,x\n")
    schema = {"t": T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])}
    assert ingest(spark, {"t": "t.csv"}, str(source), str(target), schema).first().status == "loaded"
    (source / "t.csv").write_text("b,a\nnot a number,x\n")
    reports = [ingest(spark, {"t": "t.csv"}, str(source), str(target), schema).first() for _ in range(2)]
    assert reports[0] == reports[1] and reports[0].status == "failed"
    (source / "t.csv").write_text("c,a\n7,x\n")
    assert ingest(spark, {"t": "t.csv"}, str(source), str(target), schema).first().status == "failed"
    assert [tuple(r) for r in read_stored(spark, str(target), "t").collect()] == [("x", 7)]


def test_file_without_text_is_read_by_several_tasks(spark, tmp_path):
    # made-up order lines for the test
    rows = [f"{i},1,{i % 7},{i % 5},2023-01-02 00:00:00,{i % 90}.5,1.25" for i in range(20000)]
    header = ",".join(RAW_SCHEMAS["order_items"].names)
    for sep in ("\n", "\r\n"):
        path = _write(str(tmp_path), f"lines{len(sep)}.csv", sep.join([header, *rows]) + sep)
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
        try:
            lines = read_csv(spark, path, RAW_SCHEMAS["order_items"], line_sep=sep)
            assert lines.rdd.getNumPartitions() > 1
            assert lines.count() == 20000
            assert lines.agg({"order_id": "sum"}).first()[0] == sum(range(20000))
            assert lines.where("freight_value = 1.25").count() == 20000
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_missing_marks_are_null_outside_text(spark, tmp_path):
    path = _write(str(tmp_path), "products.csv", "a,b,c\nNA,NA,NA\nx,5,2023-01-02 03:04:05\n,,nan\n")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType()), T.StructField("c", T.TimestampNTZType())])
    rows = [tuple(r) for r in read_csv(spark, path, schema).collect()]
    assert rows == [("NA", None, None), ("x", 5, dt.datetime(2023, 1, 2, 3, 4, 5)), (None, None, None)]


def test_views_follow_replaced_tables(spark, tmp_path):
    folder = str(tmp_path)
    orders = lambda *ids: spark.createDataFrame([(i, 1, "delivered", *[None] * 5) for i in ids], RAW_SCHEMAS["shop_orders"])
    assert write_table(orders(1, 2, 3), folder, "shop_orders") == 3
    write_table(spark.createDataFrame([(1, 1, 5, 5, None, 2.5, 0.5)], RAW_SCHEMAS["order_items"]), folder, "order_items")
    write_table(spark.createDataFrame([(1, 1, 1, "x", "SP")], RAW_SCHEMAS["customers"]), folder, "customers")
    raw = {n: stored_path(folder, n) for n in jobs.MART_TABLES}
    follow(spark, "kept_view", raw["shop_orders"])
    jobs.build_marts(spark, raw, str(tmp_path / "marts"))
    seen = lambda: (spark.table("kept_view").count(), spark.table("stg_orders").count())
    assert seen() == (3, 3)
    write_table(orders(7), folder, "shop_orders")
    assert seen() == (1, 1) and spark.table("stg_orders").first().order_id == 7
    assert write_table(orders(), folder, "shop_orders") == 0
    assert seen() == (0, 0)
    write_table(orders(4, None), folder, "shop_orders")
    assert seen() == (2, 1)


def test_stopped_write_keeps_the_old_table(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path), "t")
    stops = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_table(stops, str(tmp_path), "t")
    assert read_stored(spark, str(tmp_path), "t").count() == 5
