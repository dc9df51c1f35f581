"""Jobs over the order-status feed, read as a stream.

The feed delivers events in arrival order; some arrive late and about 1% are
delivered twice.  Each job removes repeated ``update_id`` values with Spark's
streaming deduplication (state kept in the checkpoint), so results do not depend
on how the feed is cut into micro-batches.

Keyed results are plain Parquet.  A micro-batch writes the keys that it changed
as a partition of its own, which a replay replaces; readers take each key's rows
from its newest batch.  Nothing that is stored is ever rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlet.functions.money import round_ratio_double
from martlet.functions.status import FINAL_STATUSES, status_stage
from martlet.functions.timecols import MICROS_PER_HOUR, as_event_time, from_event_time, micros_between, ntz_literal
from martlet.sources.schemas import RAW_SCHEMAS
from martlet.sources.tables import find_table, write_parts

FEED = "order_status_updates"


def read_feed_stream(spark: SparkSession, data_dir: str, table: str = FEED,
                     files_per_trigger: int | None = None, bytes_per_trigger: int | None = None) -> DataFrame:
    """The status feed stored as ``<table>.parquet``, a file or a folder of parts, read as a stream.

    New parts landing in the folder are picked up by later micro-batches.  One
    micro-batch takes all that waits, or up to so many parts or bytes (one part at least).
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[FEED])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    # A stream reads a single file only through a pattern; this one matches the table's own name alone.
    return reader.parquet(f"{data_dir}/{table}.parque[t]")


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _keep_changes(per_key: DataFrame, table_path: str, checkpoint: str, available_now: bool, shape=lambda batch: batch) -> StreamingQuery:
    """Store the keys that each micro-batch changed, in the rows that ``shape`` makes of them."""
    writer = per_key.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_parts(shape(batch).withColumn("batch", F.lit(batch_id)), table_path, ["batch"]))
    return _run(writer, checkpoint, available_now)


def _newest(spark: SparkSession, table_path: str, schema: str, keys: list[str]) -> DataFrame:
    """Each key's rows from the last batch that changed it; none before the first batch."""
    rows = find_table(spark, table_path, f"{schema}, batch bigint")
    if rows is None:
        return spark.createDataFrame([], schema)
    last = F.max("batch").over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).where("batch = _last").drop("batch", "_last")


def deduplicated(feed: DataFrame) -> DataFrame:
    """Each ``update_id`` once, whenever its copies arrive."""
    return feed.dropDuplicates(["update_id"])


# -- exactly-once landing ------------------------------------------------------

def land_feed(feed: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct event once to a Parquet table (the file sink commits atomically)."""
    writer = deduplicated(feed).writeStream.format("parquet").outputMode("append").option("path", sink_path)
    return _run(writer, checkpoint, available_now)


def read_landed(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS[FEED]).parquet(sink_path)


# -- current status per order ---------------------------------------------------

def _event():
    """A status event, ordered by time, then stage, then id; null without a status."""
    status = F.col("order_status")
    return F.when(status.isNotNull(), F.struct(
        F.col("updated_at"), status_stage(status).alias("stage"), F.col("update_id"), status.alias("status"),
    ))


_CURRENT = ("order_id bigint, latest struct<updated_at:timestamp_ntz,stage:int,update_id:bigint,status:string>, "
            "events bigint, last_received_at timestamp_ntz")


def track_current_status(feed: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep each order's latest status (by event time, then stage, then id) up to date."""
    per_order = deduplicated(feed).groupBy("order_id").agg(
        F.max(_event()).alias("latest"),
        F.count(F.lit(1)).alias("events"),
        F.max("received_at").alias("last_received_at"),
    )
    return _keep_changes(per_order, table_path, checkpoint, available_now)


def read_current_status(spark: SparkSession, table_path: str) -> DataFrame:
    return _newest(spark, table_path, _CURRENT, ["order_id"]).where(F.col("latest").isNotNull()).select(
        "order_id",
        F.col("latest.status").alias("order_status"),
        F.col("latest.updated_at").alias("updated_at"),
        F.col("events").cast("bigint"),
        "last_received_at",
    )


def stuck_orders(current: DataFrame, as_of: dt.datetime = dt.datetime(2024, 1, 1),
                 limit_hours: int = 168) -> DataFrame:
    """Orders whose current status is not final and unchanged for more than ``limit_hours``."""
    span = micros_between(F.col("updated_at"), ntz_literal(as_of))
    return current.where(
        ~F.col("order_status").isin(*FINAL_STATUSES) & (span > F.lit(limit_hours * MICROS_PER_HOUR))
    ).select(
        "order_id", "order_status", "updated_at",
        round_ratio_double(span, F.lit(MICROS_PER_HOUR), 2).alias("hours_stuck"),
    )


# -- status history per order ---------------------------------------------------

def _periods(batch: DataFrame) -> DataFrame:
    """One row per period of each order in ``batch``, from all its events so far."""
    in_order = Window.partitionBy("order_id").orderBy("updated_at", "stage", "update_id")
    by_time = Window.partitionBy("order_id").orderBy("updated_at")
    events = batch.select("order_id", F.inline("events"))
    counted = events.withColumn("_next", F.lead("updated_at").over(in_order)).where("_next IS NULL OR _next > updated_at")
    changes = counted.withColumn("_was", F.lag("status").over(by_time)).where("_was IS NULL OR _was <> status")
    return changes.select("order_id", F.col("status").alias("order_status"), F.col("updated_at").alias("valid_from"),
                          F.lead("updated_at").over(by_time).alias("valid_to"))


def track_status_history(feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every order's statuses as periods; a late event corrects the periods stored before.

    Of several events at one time the last by stage and id counts, and successive
    events with one status make one period.
    """
    per_order = deduplicated(feed).groupBy("order_id").agg(F.collect_set(_event()).alias("events"))
    return _keep_changes(per_order, table_path, checkpoint, available_now, _periods)


def read_status_history(spark: SparkSession, table_path: str) -> DataFrame:
    """``valid_to`` is the start of the order's next period, NULL for the current one."""
    schema = "order_id bigint, order_status string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    return _newest(spark, table_path, schema, ["order_id"]).withColumn("is_current", F.col("valid_to").isNull())


def daily_backlog(history: DataFrame) -> DataFrame:
    """Per day and unfinished status, the orders in it at the day's end.

    A period counts from the day it starts up to the day before it ends.  Starts
    and ends are summed per day and then along the days, so an order that waits
    for months costs two rows, not one per day.
    """
    last_day = history.agg(F.max(F.to_date("valid_from"))).scalar()
    moves = history.where(~F.col("order_status").isin(*FINAL_STATUSES)).select(
        "order_status", F.inline(F.array(F.struct(F.to_date("valid_from").alias("day"), F.lit(1).alias("change")),
                                         F.struct(F.to_date("valid_to").alias("day"), F.lit(-1).alias("change")))))
    changes = moves.where("day IS NOT NULL").groupBy("order_status", "day").agg(F.sum("change").alias("change"))
    along = Window.partitionBy("order_status").orderBy("day")
    levels = changes.select("order_status", "day", F.sum("change").over(along).alias("orders"), F.lead("day").over(along).alias("until"))
    until = F.coalesce(F.date_sub("until", 1), last_day)
    return levels.where("orders > 0").select(F.explode(F.sequence("day", until)).alias("day"), "order_status", "orders")


# -- creation-to-delivery lead time -------------------------------------------

def track_lead_times(feed: DataFrame, table_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Per order, the earliest 'created' and 'delivered' events; stored once both are seen."""
    per_order = deduplicated(feed).groupBy("order_id").agg(
        F.min(F.when(F.col("order_status") == "created", F.col("updated_at"))).alias("created_at"),
        F.min(F.when(F.col("order_status") == "delivered", F.col("updated_at"))).alias("delivered_at"),
    )
    return _keep_changes(per_order, table_path, checkpoint, available_now,
                         lambda batch: batch.where("created_at IS NOT NULL AND delivered_at IS NOT NULL"))


def read_lead_times(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "order_id bigint, created_at timestamp_ntz, delivered_at timestamp_ntz"
    return _newest(spark, table_path, schema, ["order_id"]).select(
        "order_id", "created_at", "delivered_at",
        round_ratio_double(micros_between("created_at", "delivered_at"), F.lit(MICROS_PER_HOUR), 2)
        .alias("lead_hours"),
    )


# -- hourly status changes, late events included --------------------------------

HOURLY_KEYS = ["window_start", "order_status", "order_id"]


def track_hourly_changes(feed: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Events per (hour of change, status, order), kept for every window however late.

    Counting per order inside each window keeps the distinct-order count exact;
    the per-window totals are a cheap aggregate of the stored table.
    """
    hour = F.window("updated_at", "1 hour")
    per_key = deduplicated(feed).groupBy(
        hour.start.alias("window_start"), "order_status", "order_id"
    ).agg(F.count(F.lit(1)).alias("events"))
    return _keep_changes(per_key, table_path, checkpoint, available_now)


def read_hourly_changes(spark: SparkSession, table_path: str) -> DataFrame:
    schema = "window_start timestamp_ntz, order_status string, order_id bigint, events bigint"
    stored = _newest(spark, table_path, schema, HOURLY_KEYS)
    return stored.groupBy("window_start", "order_status").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
    ).select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        (F.col("window_start").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "order_status", "events", "orders",
    )


# -- hourly counts finalized by a watermark ------------------------------------

def track_hourly_final(feed: DataFrame, sink_path: str, checkpoint: str, delay: str = "2 hours",
                       available_now: bool = True) -> StreamingQuery:
    """Hourly status counts emitted once event time passes the window end by ``delay``.

    Events older than the watermark are dropped, and so is the deduplication
    state behind it, keeping state bounded by the delay.
    """
    counted = (
        feed.withColumn("_event", as_event_time("updated_at"))
        .withWatermark("_event", delay)
        .dropDuplicatesWithinWatermark(["update_id"])
        .groupBy(F.window("_event", "1 hour").alias("w"), "order_status")
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("order_id").alias("approx_orders"))
        .select(from_event_time("w.start").alias("window_start"), from_event_time("w.end").alias("window_end"),
                "order_status", F.col("events").cast("bigint"), F.col("approx_orders").cast("bigint"))
    )
    writer = counted.writeStream.format("parquet").outputMode("append").option("path", sink_path)
    return _run(writer, checkpoint, available_now)


# -- orders snapshot merge ------------------------------------------------------

def snapshot_of_orders(orders: DataFrame) -> DataFrame:
    """Per order: smallest customer, earliest purchase and the status of highest stage."""
    status = F.col("order_status")
    best = F.min(F.when(status.isNotNull(), F.struct((-status_stage(status)).alias("neg_stage"), status.alias("s"))))
    return orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_purchase_timestamp").alias("order_purchase_timestamp"),
        best.alias("_best"),
    ).select("order_id", "customer_id", "order_purchase_timestamp",
             F.col("_best.s").alias("order_status"), F.lit("snapshot").alias("source"))


def merge_feed_into_snapshot(snapshot: DataFrame, current: DataFrame, created: DataFrame) -> DataFrame:
    """The snapshot with current feed statuses merged in.

    Known orders take the feed status (source 'feed'); orders the snapshot
    lacks are inserted with no customer and their first 'created' time (source
    'feed_new').  An order inserted earlier keeps its 'feed_new' origin, so
    merging the same source again changes nothing.
    """
    was = F.col("source")
    merged = (snapshot.join(current.select("order_id", F.col("order_status").alias("_status")), "order_id", "full")
              .join(created, "order_id", "left"))
    return merged.select(
        "order_id", "customer_id",
        F.when(was.isNull(), F.col("created_at")).otherwise(F.col("order_purchase_timestamp")).alias("order_purchase_timestamp"),
        F.coalesce("_status", "order_status").alias("order_status"),
        F.when(was.isNull() | (was == "feed_new"), "feed_new").when(F.col("_status").isNotNull(), "feed").otherwise(was).alias("source"))


def created_times(landed: DataFrame) -> DataFrame:
    """Per order, the time of its earliest 'created' event in the feed."""
    return landed.where(F.col("order_status") == "created").groupBy("order_id").agg(
        F.min("updated_at").alias("created_at")
    )

