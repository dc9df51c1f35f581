"""Monthly revenue by batches: right after every batch, stop and restart, with one pass over the history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martlet.operators import incremental
from martlet.operators.facts import monthly_revenue, order_metrics
from martlet.operators.incremental import MonthlyRevenueLedger
from martlet.sources.schemas import RAW_SCHEMAS


def _batches(spark):
    # Made-up orders for the test: repeats in later batches, a customer who returns, NULLs, a batch without lines.
    jan, feb = dt.datetime(2023, 1, 5), dt.datetime(2023, 2, 7)
    orders = [(0, 1, 10, "shipped", jan), (0, 2, 20, "shipped", jan), (0, 3, None, "shipped", feb), (0, None, 30, "shipped", feb),
              (1, 1, 10, "shipped", jan), (1, 1, 10, "delivered", jan), (1, 4, 20, "shipped", jan), (1, 5, 50, "shipped", None),
              (2, 6, 60, "shipped", jan), (3, 7, 10, "shipped", feb), (3, 3, None, "shipped", feb)]
    items = [(0, 1, 1, 10.25), (0, 1, 2, 5.0), (0, 2, 1, None), (0, 3, 1, 7.5), (1, 4, 1, 1.1), (1, 5, 1, 2.2), (3, 7, 1, 3.3)]
    orders = spark.createDataFrame(orders, "batch_id long, order_id long, customer_id long, order_status string, order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame(items, "batch_id long, order_id long, order_item_id int, price double")
    return tuple(df.select("batch_id", *(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[t]))
                 for df, t in ((orders, "shop_orders"), (items, "order_items")))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_batch_leaves_the_months_of_all_rows_so_far(spark, tmp_path):
    orders, items = _batches(spark)
    ledger = MonthlyRevenueLedger(spark, str(tmp_path))
    for upto in range(4):
        so_far = [df.where(F.col("batch_id") <= upto) for df in (orders, items)]
        ledger.merge_batches(*so_far)
        assert _rows(ledger.read()) == _rows(monthly_revenue(order_metrics(*so_far)))
    assert ledger.merge_batches(orders, items) == 0


def test_waiting_batches_share_one_pass_and_a_stop_loses_nothing(spark, tmp_path, monkeypatch):
    orders, items = _batches(spark)
    ledger = MonthlyRevenueLedger(spark, str(tmp_path))
    passes, merges = [], []
    find, write = incremental.revenue_by_batch, incremental.write_parts

    def stopping(df, path, by):
        if path == ledger.months:
            merges.append(path)
            if len(merges) == 3:
                raise RuntimeError("stopped")
        write(df, path, by)
    monkeypatch.setattr(incremental, "revenue_by_batch", lambda *a: passes.append(a) or find(*a))
    monkeypatch.setattr(incremental, "write_parts", stopping)
    try:
        ledger.merge_batches(orders, items)
    except RuntimeError:
        pass
    assert len(passes) == 1 and ledger.next_batch() == 2
    ledger.merge_batches(orders, items)
    assert len(passes) == 2 and len(merges) == 5
    assert _rows(ledger.read()) == _rows(monthly_revenue(order_metrics(orders, items)))
