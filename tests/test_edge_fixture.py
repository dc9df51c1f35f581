"""A hand-built edge fixture with worked-out results.

The rows are made up for the test: string ids, a repeated order, a NULL-key
order, an unknown status, a negative and a NULL price, and delivery times that
tell calendar days from elapsed days.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from martlet.operators import facts, reports, staging


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def edge(spark):
    orders = spark.createDataFrame([
        ("o1", "c1", "delivered", ts("2018-01-01T23:00:00"), ts("2018-01-03T01:00:00")),
        ("o2", "c1", "delivered", ts("2018-01-31T10:00:00"), ts("2018-02-05T12:00:00")),
        ("o3", "c2", "canceled", ts("2018-02-01T00:00:00"), None),
        ("o4", "c3", "shipped", ts("2018-02-10T08:00:00"), None),
        ("o5", "c4", "lost", ts("2018-02-11T08:00:00"), None),
        ("o5", "c4", "lost", ts("2018-02-11T08:00:00"), None),
        ("o6", None, None, None, None),
        (None, "c5", "created", ts("2018-03-01T00:00:00"), None),
    ], "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
       "order_delivered_customer_date timestamp_ntz")
    items = spark.createDataFrame([
        ("o1", 1, "p1", "s1", 100.00, 10.00), ("o1", 2, "p2", "s1", 150.00, 0.00),
        ("o2", 1, "p1", "s2", 250.00, 5000.00), ("o3", 1, "p3", "s2", 100.00, 5000.01),
        ("o5", 1, "p2", None, 250.01, 1.00), ("o6", 1, "p1", "s1", -5.00, 1.00),
        ("o9", 1, "p9", "s1", 10000.01, None),
    ], "order_id string, order_item_id int, product_id string, seller_id string, price double, "
       "freight_value double")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "books"), ("p3", None)],
                                     "product_id string, product_category_name string")
    return orders, items, products


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_order_metrics(edge):
    orders, items, _ = edge
    got = _rows(facts.order_metrics(orders, items), ["order_id", "total_value", "items_count", "delivery_days"])
    assert got == sorted([("o1", Decimal("250.00"), 2, 2), ("o2", Decimal("250.00"), 1, 5),
                          ("o3", Decimal("100.00"), 1, None), ("o5", Decimal("500.02"), 2, None),
                          ("o6", Decimal("-5.00"), 1, None)], key=str)


def test_customer_stats_and_kpis(edge):
    orders, items, _ = edge
    m = facts.order_metrics(orders, items)
    got = _rows(facts.customer_stats(m), ["customer_id", "total_orders", "lifetime_value",
                                         "avg_delivery_days", "customer_segment"])
    assert got == sorted([("c1", 2, Decimal("500.00"), 3.5, "mid_value"),
                          ("c2", 1, Decimal("100.00"), None, "low_value"),
                          ("c4", 1, Decimal("500.02"), None, "high_value"),
                          (None, 1, Decimal("-5.00"), None, "low_value")], key=str)
    k = reports.kpi_summary(m).first()
    assert (k.total_orders, k.avg_order_value, k.avg_delivery_days) == (5, Decimal("219.00"), 3.5)


def test_mart_uses_elapsed_days_and_staged_lines(edge):
    orders, items, _ = edge
    mart = facts.mart_order_metrics(staging.stg_orders(orders), staging.stg_order_items(items))
    got = _rows(mart, ["order_id", "delivery_days", "total_value", "items_count"])
    assert got == sorted([("o1", 1, Decimal("250.00"), 2), ("o2", 5, Decimal("250.00"), 1),
                          ("o3", None, Decimal("100.00"), 1), ("o5", None, Decimal("500.02"), 2)], key=str)
    q = _rows(facts.mart_delivery_quality(mart), ["order_status", "orders", "avg_delivery_days", "avg_order_value"])
    assert q == sorted([("delivered", 2, 3.0, Decimal("250.00")), ("canceled", 1, None, Decimal("100.00")),
                        ("lost", 1, None, Decimal("500.02"))], key=str)


def test_reports(edge):
    orders, items, products = edge
    m = facts.order_metrics(orders, items)
    dq = reports.data_quality_summary(orders).first()
    assert (dq.total_rows, dq.duplicate_ids, dq.null_customer_ids, dq.null_timestamps,
            dq.invalid_statuses) == (8, 1, 1, 1, 2)
    cats = _rows(reports.category_performance(items, products),
                 ["product_category_name", "orders", "revenue", "avg_price", "revenue_share_pct"])
    assert cats == sorted([("books", 2, Decimal("400.01"), Decimal("200.01"), 53.69),
                           ("toys", 3, Decimal("345.00"), Decimal("115.00"), 46.31)], key=str)
    dqual = [tuple(r) for r in reports.delivery_quality(m).collect()]
    assert dqual[0] == ("delivered", 2, 3.5, Decimal("250.00"), 40.0)
    assert dqual[-1][0] is None and dqual[-1][4] == 20.0
    growth = [tuple(r) for r in reports.monthly_growth(facts.monthly_revenue(m)).collect()]
    assert [(g[0].month, g[3], g[4]) for g in growth] == [(1, None, None), (2, 20.0, 100.0)]
    seg = _rows(reports.customer_segments(facts.customer_stats(m)),
                ["customer_segment", "customers", "avg_ltv", "avg_orders", "avg_delivery_days"])
    assert seg == sorted([("high_value", 1, Decimal("500.02"), 1.0, None),
                          ("mid_value", 1, Decimal("500.00"), 2.0, 3.5),
                          ("low_value", 2, Decimal("47.50"), 1.0, None)], key=str)
