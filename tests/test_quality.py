"""Rule checks, model tests, profiles and row-level checks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import Row

from martlet.operators import model_checks, rules
from martlet.plans import quality
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_in_set, quality.CHECK_IN_SET_SQL),
    (quality.check_between, quality.CHECK_BETWEEN_SQL),
    (quality.check_row_count, quality.CHECK_ROW_COUNT_SQL),
    (quality.check_unique_proportion, quality.CHECK_UNIQUE_PROPORTION_SQL),
    (quality.check_regex, quality.CHECK_REGEX_SQL),
    (quality.test_not_null, quality.TEST_NOT_NULL_SQL),
    (quality.order_timeline_violations, quality.ORDER_TIMELINE_VIOLATIONS_SQL),
    (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    (quality.referential_integrity, quality.REFERENTIAL_INTEGRITY_SQL),
    (quality.model_tests, quality.MODEL_TESTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, plan, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(plan(spark, data_dir)), rows_of_duck(duck(data_dir), sql))


def test_summary_reads_the_results_once(spark, tmp_path):
    row = lambda table, success: Row(table_name=table, suite=f"{table}_suite", success=success)
    rows = [row("b", False), row("b", True), row("a", True), row("c", None), row("d", False), row(None, False)]
    spark.createDataFrame(rows, "table_name string, suite string, success boolean").write.parquet(str(tmp_path / "results"))
    summary = rules.summarize(spark.read.parquet(str(tmp_path / "results")))
    assert sorted((tuple(r) for r in summary.collect()), key=str) == sorted((
        (table, f"{table}_suite", n, failed, success, 1, 5, ["b", "d"]) for table, n, failed, success in (
            ("a", 1, 0, True), ("b", 2, 1, False), ("c", 1, 0, None), ("d", 1, 1, False), (None, 1, 1, False))), key=str)
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert rules.summarize(spark.read.parquet(str(tmp_path / "results")).limit(0)).count() == 0


def test_suite_has_fifteen_rules_and_summary_agrees(spark, odd_dir):
    res = quality.validate_suite(spark, odd_dir)
    rows = res.collect()
    assert len(rows) == 15
    summary = {r.table_name: r for r in quality.validation_summary(spark, odd_dir).collect()}
    assert set(summary) == {"shop_orders", "order_items", "customers"}
    for t, s in summary.items():
        mine = [r for r in rows if r.table_name == t]
        assert s.rules == len(mine)
        assert s.success == all(r.success for r in mine)
    failed = sorted(t for t, s in summary.items() if not s.success)
    assert all(list(s.failed_tables) == failed for s in summary.values())
    assert all(s.tables_passed == 3 - len(failed) and s.tables_total == 3 for s in summary.values())


def test_rules_pass_and_fail_on_small_rows(spark):
    # A tiny table built for the test: one NULL id, one repeated id, one bad status.
    df = spark.createDataFrame([
        Row(order_id=1, status="delivered", price=10.0),
        Row(order_id=1, status="Delivered", price=10000.0),
        Row(order_id=None, status=None, price=10000.01),
        Row(order_id=3, status="shipped", price=None),
    ], "order_id bigint, status string, price double")
    suite = rules.Suite("s", "t", (
        rules.check_not_null("order_id"), rules.check_unique("order_id"),
        rules.check_in_set("status", ("delivered", "shipped")),
        rules.check_between("price", 0, 10000), rules.check_row_count(1, 4),
        rules.check_unique_proportion("order_id", min_value=0.5),
    ))
    got = {r.rule: r for r in rules.validate(df, suite, with_values=True).collect()}
    assert got["not_null"].unexpected_count == 1 and not got["not_null"].success
    assert got["unique"].unexpected_count == 2 and got["unique"].missing_count == 1
    assert got["in_set"].unexpected_count == 1 and got["in_set"].unexpected_values == ["Delivered"]
    assert got["between"].unexpected_count == 1 and got["between"].missing_count == 1
    assert got["row_count_between"].success and got["row_count_between"].observed_value == 4
    assert got["unique_proportion_between"].observed_value == pytest.approx(2 / 3)
    assert got["unique_proportion_between"].success


def test_empty_table_rules(spark):
    df = spark.createDataFrame([], "order_id bigint")
    suite = rules.Suite("s", "t", (rules.check_not_null("order_id"),
                                   rules.check_unique_proportion("order_id", min_value=0.95)))
    got = {r.rule: r for r in rules.validate(df, suite).collect()}
    assert got["not_null"].success and got["not_null"].unexpected_percent is None
    assert got["unique_proportion_between"].success is False


def test_quarantine_partitions_input(spark, odd_dir):
    bad = quality.orders_quarantine(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/shop_orders.parquet")
    clean_n = raw.count() - bad.count()
    assert bad.where("size(reasons) = 0").count() == 0
    assert clean_n >= 0
    assert bad.where("order_id IS NULL").count() == raw.where("order_id IS NULL").count()


def test_validation_run_rows(spark, sf0001):
    rows = quality.validation_run(spark, sf0001, run_id="r1").collect()
    assert len(rows) == 15 and {r.run_id for r in rows} == {"r1"}


def test_unreadable_table_fails_alone(spark, sf0001, tmp_path):
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in quality.SUITE_TABLES}
    whole = quality.run_validation(tables, "007", str(tmp_path / "whole"), str(tmp_path / "a")).collect()
    tables["customers"] = tables["customers"].drop("customer_state")
    rows = quality.run_validation(tables, "007", str(tmp_path / "history"), str(tmp_path / "b")).collect()
    others = [{r for r in x if r.table_name != "customers"} for x in (whole, rows)]
    assert others[0] == others[1] and len(others[0]) == 11
    failed = [r for r in rows if r.table_name == "customers"]
    assert len(failed) == 4 and not any(r.success for r in failed) and {r.element_count for r in failed} == {None}
    assert {r.run_id for r in rows} == {"007"}
    verdict = {r.table_name: r.success for r in spark.read.parquet(str(tmp_path / "b")).collect()}
    assert verdict["customers"] is False and len(verdict) == 3


def test_stored_rules_fail_alone(spark, tmp_path):
    # A made-up suite: good rules beside an unknown type, a missing column, a bad pattern and a number asked of text.
    kinds = [("expect_column_values_to_be_unique", {"column": "k"}), ("expect_column_values_to_sparkle", {"column": "k"}),
             ("expect_column_values_to_not_be_null", {"column": "colour"}), ("expect_column_values_to_match_regex", {"column": "v", "regex": "("}),
             ("expect_column_values_to_be_between", {"column": "v", "min_value": 1}), ("expect_column_values_to_be_in_set", {"column": "v"}),
             ("expect_column_values_to_match_regex", {"column": "v", "regex": "^a"})]
    (tmp_path / "own.json").write_text(json.dumps({"name": "own", "expectations": [{"type": t, "kwargs": k} for t, k in kinds]}, indent=1))
    table = spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], "k long, v string")
    found = {(r.rule.split("_to_")[1], r.column_name, r.success): r for r in
             quality.validate_stored_suites({"t": table}, quality.stored_suites(spark, str(tmp_path)), {"own": "t"}).collect()}
    good = [r for r in found.values() if r.error is None]
    assert sorted((r.unexpected_count, r.element_count, r.success) for r in good) == [(1, 3, False), (2, 3, False)]
    assert sum(r.error is not None and not r.success and r.element_count is None for r in found.values()) >= 4


def test_repeated_values_and_model_tests(spark):
    model = spark.createDataFrame([(5, 1), (5, None), (5, 2), (6, 3), (None, 4), (None, None), (7, 3), (7, 5)], "a long, b long")
    declared = [("m", "a", "unique"), ("m", "b", "not_null"), ("m", "b", "unique"), ("m", "a", "not_null")]
    values = model_checks.unique_failures({"m": model}, [("m", "a"), ("m", "b")])
    assert sorted(map(tuple, values.collect())) == [("m", "a", 5, 3), ("m", "a", 7, 2), ("m", "b", 3, 2)]
    found = sorted(map(tuple, model_checks.run_model_tests({"m": model}, declared).collect()))
    assert found == [("m", "a", "not_null", 2, False), ("m", "a", "unique", 2, False), ("m", "b", "not_null", 2, False), ("m", "b", "unique", 1, False)]
    empty = model_checks.run_model_tests({"m": model.limit(0)}, declared).collect()
    assert [(r.failures, r.passed) for r in empty] == [(0, True)] * 4
