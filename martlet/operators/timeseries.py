"""Daily and monthly series: revenue anomalies and a demand forecast.

Series are indexed by calendar days or months, so their length is bounded by
the calendar span of the data; the ordered windows below hold one row per day
or month, never one per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import money, round_money
from martlet.functions.timecols import month_start
from martlet.operators.entities import distinct_lines, order_facts


def daily_revenue_anomalies(items: DataFrame, orders: DataFrame, window: int = 28,
                            threshold: float = 3.0) -> DataFrame:
    """Days whose line revenue is ``threshold`` or more sample deviations from the last ``window`` days."""
    purchase = order_facts(orders).select("order_id", F.col("purchase").cast("date").alias("day")).where(
        F.col("day").isNotNull()
    )
    daily = distinct_lines(items).join(purchase, "order_id").groupBy("day").agg(
        F.coalesce(F.sum(money("price")), F.lit(0)).alias("_rev")
    )
    span = daily.agg(F.min("day").alias("a"), F.max("day").alias("b"))
    calendar = span.select(F.explode(F.sequence("a", "b")).alias("day"))
    dense = calendar.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("_rev"), F.lit(0).cast("decimal(28,2)")).alias("_rev")
    )
    w = Window.orderBy("day").rowsBetween(-window, -1)
    rev = F.col("_rev").cast("double")
    stats = dense.select(
        "day", "_rev",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(rev).over(w).alias("baseline_mean"),
        F.stddev_samp(rev).over(w).alias("baseline_std"),
    ).where(F.col("_n") == window)
    z = (F.col("_rev").cast("double") - F.col("baseline_mean")) / F.col("baseline_std")
    return stats.where(F.col("baseline_std") > 0).select(
        "day", round_money(F.col("_rev")).alias("revenue"), "baseline_mean", "baseline_std", z.alias("z"),
    ).where(F.abs(F.col("z")) >= threshold)


def category_demand_forecast(items: DataFrame, orders: DataFrame, products: DataFrame,
                             history: int = 12) -> DataFrame:
    """Next month's line count per category from a least-squares trend over recent months.

    Per category, months of the last ``history`` with no lines count as 0.  The
    fit is closed-form (sums of t, y, t*y, t*t), so it is a plain aggregate.
    """
    purchase = order_facts(orders).select("order_id", month_start("purchase").alias("month")).where(
        F.col("month").isNotNull()
    )
    lines = distinct_lines(items).join(purchase, "order_id").join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    )
    monthly = lines.groupBy("product_category_name", "month").agg(F.count(F.lit(1)).alias("y"))
    last = monthly.agg(F.max("month")).scalar()
    t = (F.year(last) * 12 + F.month(last)) - (F.year("month") * 12 + F.month("month"))
    recent = monthly.select("product_category_name", (F.lit(history - 1) - t).alias("t"), "y", "month").where(
        F.col("t") >= 0
    )
    # months without lines count as zero: sums over all `history` slots
    n = float(history)
    sum_t = n * (n - 1) / 2
    sum_tt = (n - 1) * n * (2 * n - 1) / 6
    fit = recent.groupBy("product_category_name").agg(
        F.sum("y").alias("sy"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.when(F.col("t") == history - 1, F.col("y")).otherwise(0)).alias("last_month_lines"),
    )
    slope = (F.lit(n) * F.col("sty") - F.lit(sum_t) * F.col("sy")) / F.lit(n * sum_tt - sum_t * sum_t)
    intercept = (F.col("sy") - slope * F.lit(sum_t)) / F.lit(n)
    forecast = F.greatest(intercept + slope * F.lit(n), F.lit(0.0))
    return fit.select(
        "product_category_name",
        F.add_months(F.lit(last).cast("date"), 1).cast("timestamp_ntz").alias("forecast_month"),
        F.col("last_month_lines").cast("bigint"),
        F.round(forecast, 1).alias("forecast_lines"),
        F.round(slope, 3).alias("trend_per_month"),
    )
