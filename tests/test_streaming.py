"""Feed jobs: final tables match batch statements, survive restarts and ignore batch cuts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from martlet.plans import streams as S
from martlet.sources.schemas import RAW_SCHEMAS
from martlet.sources.tables import read_stored, write_table
from martlet.streaming import feed
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (S.feed_dedup_sink, S.FEED_DEDUP_SINK_SQL),
    (S.order_status_current, S.ORDER_STATUS_CURRENT_SQL),
    (S.order_status_history, S.ORDER_STATUS_HISTORY_SQL),
    (S.daily_order_backlog, S.DAILY_ORDER_BACKLOG_SQL),
    (S.stuck_orders_alert, S.STUCK_ORDERS_ALERT_SQL),
    (S.order_lead_times_stream, S.ORDER_LEAD_TIMES_STREAM_SQL),
    (S.status_change_counts_hourly, S.STATUS_CHANGE_COUNTS_HOURLY_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_batch_sql(spark, odd_dir, plan, sql):
    assert_same_rows(rows_of_spark(plan(spark, odd_dir)), rows_of_duck(duck(odd_dir), sql))


def _events():
    # Made-up feed events for the test: repeats, a late event, a NULL status, equal times.
    t = dt.datetime(2023, 7, 1, 10, 0, 0)
    h = dt.timedelta(hours=1)
    rows = [
        (1, 100, "created", t, t), (2, 100, "approved", t, t + h),
        (3, 100, "shipped", t + 5 * h, t + 5 * h), (2, 100, "approved", t, t + 6 * h),
        (4, 100, "delivered", t + 30 * h, t + 30 * h), (5, 200, "created", t + h, t + h),
        (6, 200, None, t + 2 * h, t + 2 * h), (7, 200, "approved", t + h, t + 40 * h),
        (8, 300, "delivered", t + 3 * h, t + 3 * h), (9, 300, "created", t + 2 * h, t + 50 * h),
        (4, 100, "delivered", t + 30 * h, t + 30 * h),
    ]
    return rows


def _land(spark, folder, rows, cuts):
    """Parts of the feed, landed one after the other."""
    for a, b in cuts:
        part = spark.createDataFrame(rows[a:b], RAW_SCHEMAS["order_status_updates"]).coalesce(1)
        part.write.mode("append").parquet(os.path.join(folder, "order_status_updates.parquet"))


JOBS = [(feed.track_current_status, feed.read_current_status), (feed.track_status_history, feed.read_status_history),
        (feed.track_lead_times, feed.read_lead_times), (feed.track_hourly_changes, feed.read_hourly_changes)]


@pytest.mark.parametrize("track,read", JOBS, ids=[t.__name__ for t, _ in JOBS])
def test_restart_and_batch_cuts_give_the_same_table(spark, tmp_path, track, read):
    rows = _events()

    def run(source, base):
        track(feed.read_feed_stream(spark, str(source), files_per_trigger=1), f"{base}/t", f"{base}/c").awaitTermination()
        return sorted(map(tuple, read(spark, f"{base}/t").collect()), key=str)
    _land(spark, tmp_path / "one", rows, [(0, len(rows))])
    whole = run(tmp_path / "one", tmp_path / "r1")
    assert whole and read(spark, str(tmp_path / "never")).count() == 0
    _land(spark, tmp_path / "many", rows[::-1], [(0, 3), (3, 6)])
    run(tmp_path / "many", tmp_path / "r2")
    # the job stops; more of the feed lands; it restarts on the same checkpoint
    _land(spark, tmp_path / "many", rows[::-1], [(6, 8), (8, len(rows))])
    assert run(tmp_path / "many", tmp_path / "r2") == whole
    if read is feed.read_current_status:
        by_order = {r[0]: r for r in whole}
        assert by_order[100][1] == "delivered" and by_order[100][3] == 4
        assert by_order[200][1] == "approved" and by_order[200][3] == 3
        assert by_order[300][1] == "delivered"
    if read is feed.read_status_history:
        assert [r[1] for r in sorted(whole, key=lambda r: (r[0], r[2]))] == ["approved", "shipped", "delivered", "approved", "created", "delivered"]


def test_backlog_counts_each_waiting_day(spark):
    day = lambda d, h=12: dt.datetime(2023, 1, d, h)
    rows = [(1, "created", day(1), day(1, 13)), (1, "shipped", day(1, 13), day(4, 0)), (1, "delivered", day(4, 0), None),
            (2, "shipped", day(2), None), (3, "lost", day(3, 0), day(3, 1)), (3, "canceled", day(3, 1), None)]
    history = spark.createDataFrame(rows, "order_id long, order_status string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted((r.day.day, r.order_status, r.orders) for r in feed.daily_backlog(history).collect())
    assert got == [(1, "shipped", 1), (2, "shipped", 2), (3, "shipped", 2), (4, "shipped", 1)]


def test_snapshot_merge_is_idempotent(spark, sf0001):
    base = tempfile.mkdtemp(prefix="martlet-snapshot-")
    landed = os.path.join(base, "landed")
    feed.land_feed(feed.read_feed_stream(spark, sf0001), landed, os.path.join(base, "c1")).awaitTermination()
    feed.track_current_status(feed.read_feed_stream(spark, sf0001), os.path.join(base, "cur"),
                              os.path.join(base, "c2")).awaitTermination()
    current = feed.read_current_status(spark, os.path.join(base, "cur"))
    created = feed.created_times(feed.read_landed(spark, landed))
    write_table(feed.snapshot_of_orders(spark.read.parquet(f"{sf0001}/shop_orders.parquet")), base, "orders")

    def merged():
        write_table(feed.merge_feed_into_snapshot(read_stored(spark, base, "orders"), current, created), base, "orders")
        return sorted(map(tuple, read_stored(spark, base, "orders").collect()), key=str)
    first, second = merged(), merged()
    assert first == second
    assert {r[4] for r in first} <= {"snapshot", "feed", "feed_new"}
    assert len({r[0] for r in first}) == len(first)
    new = [r for r in first if r[4] == "feed_new"]
    assert all(r[1] is None for r in new)


def test_feed_may_be_a_folder_of_parts(spark, sf0001, tmp_path):
    from martlet.streaming.feed import land_feed, read_feed_stream, read_landed

    events = spark.read.parquet(f"{sf0001}/order_status_updates.parquet")
    events.repartition(3).write.parquet(str(tmp_path / "in" / "order_status_updates.parquet"))
    events.limit(1).write.parquet(str(tmp_path / "in" / "order_status_updates_old.parquet"))
    land_feed(read_feed_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    landed = read_landed(spark, str(tmp_path / "out"))
    assert landed.count() == events.select("update_id").distinct().count() > 0


def test_watermarked_counts_take_small_parts_together(spark, tmp_path):
    rows = _events()
    _land(spark, tmp_path, rows, [(i, i + 1) for i in range(len(rows))])
    counts = S.status_feed_watermarked(spark, str(tmp_path))
    base = counts.inputFiles()[0].removeprefix("file://").split("/table/")[0]
    commits = [c for c in os.listdir(os.path.join(base, "checkpoint", "commits")) if c.isdigit()]
    assert len(commits) <= 2  # the whole feed, and the windows that its watermark closes
    assert counts.where("order_status = 'created'").agg({"events": "sum"}).first()[0] == 3


def test_watermark_drops_events_of_finished_hours(spark, tmp_path):
    # Made-up feed events for the test: the last comes two days late.
    t, h = dt.datetime(2023, 7, 1, 10), dt.timedelta(hours=1)
    rows = [(1, 1, "created", t, t), (2, 2, "created", t + 24 * h, t + 24 * h), (3, 3, "created", t + 48 * h, t + 48 * h), (4, 4, "created", t, t + 49 * h)]
    _land(spark, tmp_path / "in", rows, [(i, i + 1) for i in range(4)])
    stream = feed.read_feed_stream(spark, str(tmp_path / "in"), bytes_per_trigger=1)
    feed.track_hourly_final(stream, str(tmp_path / "t"), str(tmp_path / "c")).awaitTermination()
    got = sorted((r.window_start, r.events) for r in spark.read.parquet(str(tmp_path / "t")).collect())
    assert got == [(t, 1), (t + 24 * h, 1)]
