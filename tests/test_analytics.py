"""Sales, person, fulfilment, payment and review analyses."""

from __future__ import annotations

import math

import pytest

from martlet.operators import planning
from martlet.plans import analytics as A
from martlet.sources.schemas import RAW_SCHEMAS
from martlet.sources.tables import read_tables
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (A.category_monthly_revenue, A.CATEGORY_MONTHLY_REVENUE_SQL),
    (A.seller_monthly_rank, A.SELLER_MONTHLY_RANK_SQL),
    (A.top_products_per_category, A.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (A.seller_performance, A.SELLER_PERFORMANCE_SQL),
    (A.seller_customer_flows, A.SELLER_CUSTOMER_FLOWS_SQL),
    (A.state_revenue_rollup, A.STATE_REVENUE_ROLLUP_SQL),
    (A.late_delivery_rate, A.LATE_DELIVERY_RATE_SQL),
    (A.delivery_stage_times, A.DELIVERY_STAGE_TIMES_SQL),
    (A.payment_mix, A.PAYMENT_MIX_SQL),
    (A.payments_reconciliation, A.PAYMENTS_RECONCILIATION_SQL),
    (A.review_score_by_category, A.REVIEW_SCORE_BY_CATEGORY_SQL),
    (A.review_delay_impact, A.REVIEW_DELAY_IMPACT_SQL),
    (A.customer_value_by_person, A.CUSTOMER_VALUE_BY_PERSON_SQL),
    (A.cohort_retention, A.COHORT_RETENTION_SQL),
    (A.repeat_purchase_rate, A.REPEAT_PURCHASE_RATE_SQL),
    (A.rfm_scores, A.RFM_SCORES_SQL),
    (A.installment_cash_flow, A.INSTALLMENT_CASH_FLOW_SQL),
    (A.product_abc_classes, A.PRODUCT_ABC_CLASSES_SQL),
    (A.monthly_value_drift, A.MONTHLY_VALUE_DRIFT_SQL),
    (A.order_wide_table, A.ORDER_WIDE_TABLE_SQL),
    (A.heavy_hitter_products, A.HEAVY_HITTER_PRODUCTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, plan, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(plan(spark, data_dir)), rows_of_duck(duck(data_dir), sql))


def _wide(spark, orders=(), items=()):
    """The wide order table of a few made-up orders and lines, without customers, payments and reviews."""
    rows = {"shop_orders": orders, "order_items": items}
    return planning.order_wide_table(*(spark.createDataFrame(list(rows.get(t, ())), RAW_SCHEMAS[t])
                                       for t in ("shop_orders", "order_items", "customers", "payments", "reviews")))


def test_wide_table_counts_products_and_sellers_without_copying_lines(spark):
    wide = _wide(spark, [(i, 1, "delivered", *[None] * 5) for i in (1, 2, 3)], [
        (1, 1, 5, 7, None, 10.0, 1.0), (1, 1, 5, 7, None, 10.0, 1.0),  # a repeated line counts once
        (1, 2, 5, 8, None, 2.5, None), (1, 3, None, None, None, math.nan, 0.5), (1, 4, None, 7, None, 1.0, 0.25),
        (2, 1, None, None, None, None, None), (None, 1, 5, 7, None, 99.0, 9.0)])
    found = wide.select("order_id", "lines", "products", "sellers", "revenue", "freight").orderBy("order_id").collect()
    assert [(*r[:4], str(r.revenue), str(r.freight)) for r in found] == [
        (1, 4, 1, 2, "13.50", "1.75"), (2, 1, 0, 0, "0.00", "0.00"), (3, 0, 0, 0, "0.00", "0.00")]
    assert "Expand" not in wide._jdf.queryExecution().optimizedPlan().toString()


def test_wide_table_reads_each_table_once(spark, odd_dir):
    tables = read_tables(spark, odd_dir, "shop_orders", "order_items", "customers", "payments", "reviews")
    plan = planning.order_wide_table(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == len(tables)


def test_wide_table_takes_the_furthest_status_of_repeated_orders(spark):
    wide = _wide(spark, [(i, customer, status, *[None] * 5) for i, customer, status in (
        (1, 5, "created"), (1, 4, "shipped"), (1, None, None), (2, 1, "delivered"), (2, 1, "canceled"),
        (3, None, None), (4, 1, "unheard of"), (4, 1, None), (None, 1, "delivered"))])
    assert sorted(tuple(r) for r in wide.select("order_id", "customer_id", "order_status").collect()) == [
        (1, 4, "shipped"), (2, 1, "canceled"), (3, None, None), (4, 1, "unheard of")]
