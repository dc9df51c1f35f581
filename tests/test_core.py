"""Order facts, marts, staging and reports agree with their SQL statements."""

from __future__ import annotations

import pytest

from martlet.plans import core
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (core.order_metrics, core.ORDER_METRICS_SQL),
    (core.customer_stats, core.CUSTOMER_STATS_SQL),
    (core.monthly_revenue, core.MONTHLY_REVENUE_SQL),
    (core.monthly_performance, core.MONTHLY_PERFORMANCE_SQL),
    (core.delivery_quality, core.DELIVERY_QUALITY_SQL),
    (core.kpi_summary, core.KPI_SUMMARY_SQL),
    (core.category_performance, core.CATEGORY_PERFORMANCE_SQL),
    (core.top_categories, core.TOP_CATEGORIES_SQL),
    (core.stg_orders, core.STG_ORDERS_SQL),
    (core.stg_order_items, core.STG_ORDER_ITEMS_SQL),
    (core.stg_customers, core.STG_CUSTOMERS_SQL),
    (core.mart_order_metrics, core.MART_ORDER_METRICS_SQL),
    (core.mart_delivery_quality, core.MART_DELIVERY_QUALITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, plan, sql):
    data_dir = request.getfixturevalue(folder)
    got = rows_of_spark(plan(spark, data_dir))
    want = rows_of_duck(duck(data_dir), sql)
    assert_same_rows(got, want)
