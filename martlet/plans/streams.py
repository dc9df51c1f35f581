"""The feed jobs run to completion over the stored feed, then read back.

Each call keeps its checkpoint and tables in a fresh folder under the cluster's
``spark.checkpoint.dir``; in production the same jobs run continuously with a
fixed checkpoint and pick up new feed files as they land.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from martlet.session import scratch_path
from martlet.sources.tables import read_stored, read_table, write_table
from martlet.streaming import feed


def _folder(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, "streams", name)


def feed_dedup_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _folder(spark, "landed")
    feed.land_feed(feed.read_feed_stream(spark, data_dir), os.path.join(base, "table"),
                   os.path.join(base, "checkpoint")).awaitTermination()
    return feed.read_landed(spark, os.path.join(base, "table"))


def _current(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    table = os.path.join(base, "current")
    feed.track_current_status(feed.read_feed_stream(spark, data_dir), table,
                              os.path.join(base, "checkpoint_current")).awaitTermination()
    return feed.read_current_status(spark, table)


def order_status_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir, _folder(spark, "current"))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _folder(spark, "history")
    feed.track_status_history(feed.read_feed_stream(spark, data_dir), os.path.join(base, "table"),
                              os.path.join(base, "checkpoint")).awaitTermination()
    return feed.read_status_history(spark, os.path.join(base, "table"))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir)


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.daily_backlog(_history(spark, data_dir))


def stuck_orders_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.stuck_orders(_current(spark, data_dir, _folder(spark, "stuck")))


def order_lead_times_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _folder(spark, "lead_times")
    feed.track_lead_times(feed.read_feed_stream(spark, data_dir), os.path.join(base, "table"),
                          os.path.join(base, "checkpoint")).awaitTermination()
    return feed.read_lead_times(spark, os.path.join(base, "table"))


def status_change_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _folder(spark, "hourly")
    feed.track_hourly_changes(feed.read_feed_stream(spark, data_dir), os.path.join(base, "table"),
                              os.path.join(base, "checkpoint")).awaitTermination()
    return feed.read_hourly_changes(spark, os.path.join(base, "table"))


def status_feed_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _folder(spark, "hourly_final")
    # In portions, so that the watermark moves on as the feed is read. A micro-batch has a cost of its own,
    # so their number follows the feed's size, not its number of parts.
    feed.track_hourly_final(feed.read_feed_stream(spark, data_dir, bytes_per_trigger=64 << 20), os.path.join(base, "table"),
                            os.path.join(base, "checkpoint")).awaitTermination()
    return spark.read.parquet(os.path.join(base, "table"))


def order_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _folder(spark, "snapshot")
    current = _current(spark, data_dir, base)
    landed = os.path.join(base, "landed")
    feed.land_feed(feed.read_feed_stream(spark, data_dir), landed,
                   os.path.join(base, "checkpoint_landed")).awaitTermination()
    write_table(feed.snapshot_of_orders(read_table(spark, data_dir, "shop_orders")), base, "orders")
    created = feed.created_times(feed.read_landed(spark, landed))
    write_table(feed.merge_feed_into_snapshot(read_stored(spark, base, "orders"), current, created), base, "orders")
    return read_stored(spark, base, "orders")


# ---------------------------------------------------------------------------
# SQL statements of the final results, computed in batch over the stored feed.

_STAGE = """CASE order_status WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3
  WHEN 'processing' THEN 3 WHEN 'shipped' THEN 4 WHEN 'delivered' THEN 5 WHEN 'canceled' THEN 5
  WHEN 'unavailable' THEN 5 ELSE 0 END"""

FEED_DEDUP_SINK_SQL = "SELECT DISTINCT * FROM order_status_updates"

_CURRENT_CTE = f"""d AS (SELECT DISTINCT * FROM order_status_updates),
latest AS (SELECT order_id, order_status, updated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY updated_at DESC, {_STAGE} DESC, update_id DESC) AS rn
  FROM d WHERE order_status IS NOT NULL) WHERE rn = 1),
cur AS (SELECT l.order_id, l.order_status, l.updated_at, a.events, a.last_received_at
  FROM latest l JOIN (SELECT order_id, COUNT(DISTINCT update_id) AS events, MAX(received_at) AS last_received_at
                      FROM d GROUP BY 1) a ON l.order_id = a.order_id)"""

ORDER_STATUS_CURRENT_SQL = f"WITH {_CURRENT_CTE} SELECT * FROM cur"

_HISTORY_CTE = f"""e AS (SELECT order_id, order_status, updated_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, updated_at ORDER BY {_STAGE} DESC, update_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM order_status_updates) WHERE order_status IS NOT NULL) WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, LAG(order_status) OVER (PARTITION BY order_id ORDER BY updated_at) AS was FROM e)
      WHERE was IS DISTINCT FROM order_status),
h AS (SELECT order_id, order_status, updated_at AS valid_from,
             LEAD(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to FROM c)"""

ORDER_STATUS_HISTORY_SQL = f"WITH {_HISTORY_CTE} SELECT *, valid_to IS NULL AS is_current FROM h"

DAILY_ORDER_BACKLOG_SQL = f"""WITH {_HISTORY_CTE},
days AS (SELECT CAST(UNNEST(generate_series(MIN(CAST(valid_from AS DATE)), MAX(CAST(valid_from AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM h)
SELECT day, order_status, COUNT(*) AS orders
FROM days JOIN h ON valid_from < day + INTERVAL 1 DAY AND (valid_to IS NULL OR valid_to >= day + INTERVAL 1 DAY)
WHERE order_status NOT IN ('delivered', 'canceled', 'unavailable') GROUP BY 1, 2"""

STUCK_ORDERS_ALERT_SQL = f"""WITH {_CURRENT_CTE}
SELECT order_id, order_status, updated_at,
  round((epoch_us(TIMESTAMP '2024-01-01') - epoch_us(updated_at)) / 36000000.0) / 100.0 AS hours_stuck
FROM cur WHERE order_status NOT IN ('delivered', 'canceled', 'unavailable')
  AND epoch_us(TIMESTAMP '2024-01-01') - epoch_us(updated_at) > 168 * 3600000000"""

ORDER_LEAD_TIMES_STREAM_SQL = """WITH d AS (SELECT DISTINCT * FROM order_status_updates),
t AS (SELECT order_id, MIN(updated_at) FILTER (WHERE order_status = 'created') AS created_at,
             MIN(updated_at) FILTER (WHERE order_status = 'delivered') AS delivered_at FROM d GROUP BY 1)
SELECT order_id, created_at, delivered_at,
  SIGN(epoch_us(delivered_at) - epoch_us(created_at)) *
  round(abs(epoch_us(delivered_at) - epoch_us(created_at)) / 36000000.0) / 100.0 AS lead_hours
FROM t WHERE created_at IS NOT NULL AND delivered_at IS NOT NULL"""

STATUS_CHANGE_COUNTS_HOURLY_SQL = """WITH d AS (SELECT DISTINCT * FROM order_status_updates)
SELECT date_trunc('hour', updated_at) AS window_start, date_trunc('hour', updated_at) + INTERVAL 1 HOUR AS window_end,
       order_status, COUNT(*) AS events, COUNT(DISTINCT order_id) AS orders
FROM d GROUP BY 1, 2, 3"""
