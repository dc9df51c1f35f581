"""Figures for finance and stock planning: money due, product classes, shifts in the mix, and a wide order table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.money import MONEY_OUT, money, round_money
from martlet.functions.status import status_stage
from martlet.functions.timecols import month_start
from martlet.operators.entities import customer_facts, distinct_lines, order_facts
from martlet.operators.ranking import count_below
from martlet.sources.tables import write_parts

#: Shares of revenue, in percent, at which the classes B and C begin.
B_FROM, C_FROM = 80, 95


def installment_cash_flow(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Money due per month and payment type, each payment split over its installments to the cent.

    Payments with one purchase month, type and number of parts are summed before
    they are split, so the parts never multiply the payments.
    """
    n, cents = F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1)), (money("payment_value") * 100).cast("bigint")
    each = F.call_function("div", cents, n)
    bought = order_facts(orders).select("order_id", month_start("purchase").alias("month"))
    summed = payments.join(bought, "order_id", "left").groupBy("month", "payment_type", n.alias("n")).agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum(each.cast("decimal(20,0)")), F.lit(0)).alias("each"),
        F.coalesce(F.sum((cents - each * n).cast("decimal(20,0)")), F.lit(0)).alias("left_over"))
    parts = summed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    due = F.add_months("month", F.col("part")).cast("timestamp_ntz")
    amount = F.col("each") + F.when(F.col("part") == 0, F.col("left_over")).otherwise(0)
    return parts.groupBy(due.alias("due_month"), "payment_type").agg(
        F.sum("payments").alias("parts"), (F.sum(amount) / 100).cast(MONEY_OUT).alias("amount"))


def product_abc_classes(items: DataFrame) -> DataFrame:
    """Every sold product's class by the revenue of the products that earned more."""
    revenue = items.where(F.col("product_id").isNotNull()).distinct().groupBy("product_id").agg(
        F.coalesce(round_money(F.sum(money("price"))), F.lit(0).cast(MONEY_OUT)).alias("revenue"))
    earned = F.greatest(F.col("revenue"), F.lit(0).cast(MONEY_OUT))
    total = revenue.agg(F.sum(earned)).scalar()
    ranked = count_below(revenue, "revenue", "before", descending=True, weight=earned)
    before = F.when(total > 0, F.col("before") * 100)
    return ranked.select(
        "product_id", "revenue", (before.cast("double") / total.cast("double")).alias("share_before"),
        F.when((F.col("revenue") > 0) & (before < total * B_FROM), "A").when((F.col("revenue") > 0) & (before < total * C_FROM), "B")
        .otherwise("C").alias("abc_class"))


def monthly_value_drift(orders: DataFrame, payments: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per watched column and month, how far the mix of values moved since the month before, and values not seen earlier.

    ``drift`` is half the sum of all changes in share: 0 for the same mix, 1 for
    no value in common.
    """
    months = order_facts(orders).where("purchase IS NOT NULL").select("order_id", month_start("purchase").alias("month"))

    def counted(rows: DataFrame, column: str) -> DataFrame:
        return rows.join(months, "order_id").groupBy("month", column).agg(F.count(F.lit(1)).alias("n"))
    # Lines are counted per product before they meet the product's category.
    sold = counted(items, "product_id").join(products.select("product_id", "product_category_name"), "product_id", "left")
    sold = sold.groupBy("month", "product_category_name").agg(F.sum("n").alias("n"))
    watched = {"order_status": counted(orders, "order_status"), "payment_type": counted(payments, "payment_type"), "product_category_name": sold}
    counts = reduce(DataFrame.unionByName, (
        df.select(F.lit(name).alias("column_name"), "month", F.col(name).alias("value"), "n") for name, df in watched.items()))

    along = Window.partitionBy("column_name").orderBy("month")
    totals = counts.groupBy("column_name", "month").agg(F.sum("n").alias("rows")).withColumn("next", F.lead("month").over(along))
    first = F.min("month").over(Window.partitionBy("column_name", "value")) == F.col("month")
    shares = counts.withColumn("new", first.cast("int")).join(totals, ["column_name", "month"]).withColumn("share", F.col("n") / F.col("rows"))
    # Each share counts for its own month and against the next one.
    moves = shares.select("column_name", "value", F.inline(F.array(
        F.struct("month", "share", "new"), F.struct(F.col("next").alias("month"), (-F.col("share")).alias("share"), F.lit(0).alias("new")))))
    per_value = moves.where("month IS NOT NULL").groupBy("column_name", "month", "value").agg(F.sum("share").alias("moved"), F.sum("new").alias("new"))
    drift = per_value.groupBy("column_name", "month").agg((F.sum(F.abs("moved")) / 2).alias("drift"), F.sum("new").alias("new_values"))
    begin = F.min("month").over(Window.partitionBy("column_name"))
    return drift.join(totals.withColumn("_begin", begin), ["column_name", "month"]).where("month > _begin").select(
        "column_name", "month", "rows", "drift", "new_values")


def _lines_per_order(items: DataFrame) -> DataFrame:
    """Per order: its distinct lines, products and sellers, and its exact revenue and freight.

    Two distinct counts in one aggregate would copy every line for each of them.
    Here one line per product is marked, and sums per seller are summed again per
    order.  Lines are dealt by order and product, which serves both the removal of
    repeated lines and the marks, and spreads an order with very many lines.
    """
    lines = distinct_lines(items.repartition("order_id", "product_id"))
    of_product = Window.partitionBy("order_id", "product_id").orderBy("seller_id")
    marked = lines.withColumn("first", F.col("product_id").isNotNull() & (F.row_number().over(of_product) == 1))
    per_seller = marked.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("first").alias("products"),
        F.sum(money("price")).alias("revenue"), F.sum(money("freight_value")).alias("freight"))
    return per_seller.groupBy("order_id").agg(
        F.sum("lines").alias("lines"), F.sum("products").alias("products"), F.count("seller_id").alias("sellers"),
        round_money(F.sum("revenue")).alias("revenue"), round_money(F.sum("freight")).alias("freight"))


def order_wide_table(orders: DataFrame, items: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with its customer, and its lines, payments and reviews summed up.

    Each table is reduced to one row per order before it joins, so none
    multiplies another's rows or amounts.
    """
    status = F.col("order_status")
    furthest = F.min(F.when(status.isNotNull(), F.struct((-status_stage(status)).alias("stage"), status.alias("order_status"))))
    lines = _lines_per_order(items)
    paid = payments.groupBy("order_id").agg(round_money(F.sum(money("payment_value"))).alias("paid"))
    scores = reviews.select("review_id", "order_id", "review_score").distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"))
    wide = order_facts(orders, furthest["order_status"].alias("order_status"))
    for part in (lines, paid, scores):
        wide = wide.join(part, "order_id", "left")
    wide = wide.join(customer_facts(customers).select("customer_id", "customer_state"), "customer_id", "left")
    count, amount = (lambda c: F.coalesce(c, F.lit(0)).alias(c)), (lambda c: F.coalesce(c, F.lit(0).cast(MONEY_OUT)).alias(c))
    return wide.select(
        "order_id", "order_status", "customer_id", "customer_state", F.col("purchase").alias("purchased_at"),
        F.col("delivered").alias("delivered_at"), F.col("estimated").alias("promised_at"), *map(count, ("lines", "products", "sellers")),
        *map(amount, ("revenue", "freight", "paid")), count("reviews"), "avg_score")


def store_by_month(wide: DataFrame, path: str, months: list[str] | None = None) -> None:
    """Store the wide order table by purchase month: all of it anew, or only the ``months`` named, such as 2023-07.

    Orders without a purchase time are stored under ``none``.
    """
    rows = wide.withColumn("purchase_month", F.coalesce(F.date_format("purchased_at", "yyyy-MM"), F.lit("none")))
    if months is None:
        rows.write.mode("overwrite").partitionBy("purchase_month").parquet(path)
    else:
        write_parts(rows.where(F.col("purchase_month").isin(months)), path, ["purchase_month"])
