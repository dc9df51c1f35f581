"""Sales, fulfilment, payment and review analyses over resolved entities.

Lines are distinct full rows (an exact re-export of a line counts once).  Money
is summed exactly as decimals and rounded half away from zero at the end.
Dimension joins (sellers, products) are left to adaptive execution: the
sellers table is small and is broadcast at run time, the products table grows
with the catalogue and is only broadcast when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.money import MONEY_OUT, money, round_money, round_ratio, round_ratio_double
from martlet.functions.timecols import MICROS_PER_DAY, MICROS_PER_HOUR, calendar_days, micros_between, month_start
from martlet.operators.entities import customer_facts, distinct_lines, order_facts, order_states
from martlet.operators.ranking import top_k_with_ties


def _pct(part: Column, whole: Column) -> Column:
    return round_ratio_double(part * 100, whole, 2)


def _purchased_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines with their order's earliest purchase time (lines without one dropped)."""
    purchase = order_facts(orders).select("order_id", "purchase").where(F.col("purchase").isNotNull())
    return distinct_lines(items).join(purchase, "order_id", "inner")


def category_monthly_revenue(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue, lines and distinct orders per purchase month and product category."""
    lines = _purchased_lines(items, orders).join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    )
    return lines.groupBy(month_start("purchase").alias("month"), "product_category_name").agg(
        round_money(F.sum(money("price"))).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    )


def seller_monthly_rank(items: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Per purchase month, the ``k`` sellers with most line revenue, ties kept."""
    lines = _purchased_lines(items.where(F.col("seller_id").isNotNull()), orders)
    per_seller = lines.groupBy(month_start("purchase").alias("month"), "seller_id").agg(
        round_money(F.sum(money("price"))).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    ranked = top_k_with_ties(per_seller, ["month"], [F.col("revenue").desc_nulls_last()], k)
    return ranked.select("month", "seller_id", "revenue", "lines", "rank")


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue products of every category, ties kept."""
    # A product listed several times in a category counts its lines as often.
    named = products.where(F.col("product_category_name").isNotNull()).groupBy(
        "product_id", "product_category_name"
    ).agg(F.count(F.lit(1)).alias("_times"))
    # Summed per order, then per product, before the join: a popular product joins as one row.
    per_order = items.distinct().groupBy("product_id", "order_id").agg(
        F.sum(money("price")).alias("_rev"), F.count(F.lit(1)).alias("_lines")
    )
    sold = per_order.groupBy("product_id").agg(
        F.sum("_rev").alias("_rev"), F.sum("_lines").alias("_lines"), F.count("order_id").alias("orders")
    )
    per_product = sold.join(named, "product_id", "inner").select(
        "product_category_name", "product_id",
        round_money(F.col("_rev") * F.col("_times")).alias("revenue"),
        (F.col("_lines") * F.col("_times")).alias("lines"), "orders",
    )
    ranked = top_k_with_ties(per_product, ["product_category_name"], [F.col("revenue").desc_nulls_last()], k)
    return ranked.select("product_category_name", "product_id", "revenue", "lines", "orders", "rank")


def seller_performance(items: DataFrame, orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: lines, orders, revenue, freight, delivered orders, mean days, late share."""
    lines = distinct_lines(items).where(F.col("seller_id").isNotNull())
    per_order = lines.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(money("price")).alias("_rev"),
        F.sum(money("freight_value")).alias("_freight"),
    )
    facts = order_facts(orders).select("order_id", "purchase", "delivered", "estimated")
    joined = per_order.join(facts, "order_id", "left")
    has_delivery = F.col("purchase").isNotNull() & F.col("delivered").isNotNull()
    span = F.when(has_delivery, micros_between("purchase", "delivered").cast("decimal(38,0)"))
    late = has_delivery & (calendar_days("estimated", "delivered") > 0)
    agg = joined.groupBy("seller_id").agg(
        F.sum("_lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_rev").alias("_rev"),
        F.sum("_freight").alias("_freight"),
        F.count_if(has_delivery).alias("delivered_orders"),
        F.sum(span).alias("_span"),
        F.count_if(late).alias("_late"),
    )
    states = sellers.select("seller_id", "seller_state")
    return agg.join(states, "seller_id", "left").select(
        "seller_id", "seller_state",
        F.col("lines").cast("bigint"), F.col("orders").cast("bigint"),
        round_money(F.col("_rev")).alias("revenue"),
        round_money(F.col("_freight")).alias("freight"),
        F.col("delivered_orders").cast("bigint"),
        round_ratio_double(F.col("_span"), F.col("delivered_orders") * MICROS_PER_DAY, 2).alias("avg_delivery_days"),
        _pct(F.col("_late"), F.col("delivered_orders")).alias("late_pct"),
    )


def seller_customer_flows(items: DataFrame, sellers: DataFrame, orders: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """Lines, revenue and orders from each seller state to each customer state."""
    lines = distinct_lines(items)
    states = order_states(orders, customers).select("order_id", "customer_state")
    joined = (
        lines.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .join(states, "order_id", "left")
    )
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        round_money(F.sum(money("price"))).alias("revenue"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
    ).select(
        "seller_state", "customer_state", "lines", "revenue", "orders",
        F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False)).alias("same_state"),
    )


def state_revenue_rollup(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Line revenue by customer state and purchase year, with state subtotals and a total."""
    facts = order_states(orders, customers).select("order_id", "customer_state", "purchase")
    # An order has one state and one year, so its lines are summed before the rollup.
    per_order = distinct_lines(items).groupBy("order_id").agg(F.sum(money("price")).alias("_rev"))
    dated = per_order.join(facts, "order_id", "inner").withColumn("year", F.year("purchase"))
    rolled = dated.rollup("customer_state", "year").agg(
        round_money(F.sum("_rev")).alias("revenue"),
        F.count("order_id").alias("orders"),
        F.grouping_id().alias("_g"),
    )
    level = (F.when(F.col("_g") == 0, "state_year").when(F.col("_g") == 1, "state").otherwise("total"))
    return rolled.select(
        level.alias("level"), "customer_state", F.col("year").cast("int"), "revenue", "orders"
    )


def late_delivery_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived after the promised date, per state and month."""
    facts = order_states(orders, customers).where(
        F.col("purchase").isNotNull() & F.col("delivered").isNotNull() & F.col("estimated").isNotNull()
    )
    late = calendar_days("estimated", "delivered") > 0
    agg = facts.groupBy("customer_state", month_start("purchase").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
    )
    return agg.select(
        "customer_state", "month",
        F.col("delivered_orders").cast("bigint"), F.col("late_orders").cast("bigint"),
        _pct(F.col("late_orders"), F.col("delivered_orders")).alias("late_pct"),
    )


def delivery_stage_times(orders: DataFrame) -> DataFrame:
    """Mean hours spent in approval, carrier hand-over and transit, per purchase month."""
    facts = order_facts(orders).where(F.col("purchase").isNotNull())

    def span(a: str, b: str) -> Column:
        return micros_between(a, b).cast("decimal(38,0)")

    agg = facts.groupBy(month_start("purchase").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(span("purchase", "approved")).alias("_a"), F.count(span("purchase", "approved")).alias("_an"),
        F.sum(span("approved", "carrier")).alias("_c"), F.count(span("approved", "carrier")).alias("_cn"),
        F.sum(span("carrier", "delivered")).alias("_t"), F.count(span("carrier", "delivered")).alias("_tn"),
    )
    return agg.select(
        "month", F.col("orders").cast("bigint"),
        round_ratio_double(F.col("_a"), F.col("_an") * MICROS_PER_HOUR, 2).alias("approval_hours"),
        round_ratio_double(F.col("_c"), F.col("_cn") * MICROS_PER_HOUR, 2).alias("carrier_hours"),
        round_ratio_double(F.col("_t"), F.col("_tn") * MICROS_PER_HOUR, 2).alias("transit_hours"),
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: payments, orders, value, mean installments, share of all value."""
    agg = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(money("payment_value")).alias("_value"),
        F.sum("payment_installments").alias("_inst"),
        F.count("payment_installments").alias("_inst_n"),
    )
    total = agg.agg(F.sum("_value")).scalar()
    return agg.select(
        "payment_type", F.col("payments").cast("bigint"), F.col("orders").cast("bigint"),
        round_money(F.col("_value")).alias("total_value"),
        round_ratio_double(F.col("_inst"), F.col("_inst_n"), 2).alias("avg_installments"),
        round_ratio_double(F.col("_value") * 10000, total * 100, 2).alias("value_share_pct"),
    )


def payments_reconciliation(payments: DataFrame, items: DataFrame, orders: DataFrame,
                            tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments do not match their line prices plus freight."""
    known = orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    # Lines of an order that is not on file bill nothing.
    billed = distinct_lines(items).join(known, "order_id", "left_semi").groupBy("order_id").agg(
        F.sum(F.coalesce(money("price"), F.lit(0)) + F.coalesce(money("freight_value"), F.lit(0))).alias("billed")
    )
    paid = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum(money("payment_value")).alias("paid")
    )
    universe = known.join(paid, "order_id", "full")
    joined = universe.join(billed, "order_id", "left")
    diff = F.col("paid") - F.col("billed")
    tol = F.lit(tolerance).cast("decimal(18,2)")
    status = (
        F.when(F.col("paid").isNull(), "no_payment")
        .when(F.col("billed").isNull(), "no_lines")
        .when(diff > tol, "overpaid")
        .when(-diff > tol, "underpaid")
        .otherwise("matched")
    )
    return joined.select(
        "order_id",
        F.col("billed").cast(MONEY_OUT).alias("billed"),
        F.col("paid").cast(MONEY_OUT).alias("paid"),
        diff.cast(MONEY_OUT).alias("difference"),
        status.alias("status"),
    ).where(F.col("status") != "matched")


def _review_triples(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "order_id", "review_score").distinct()


def _score_summary(df: DataFrame, key: str) -> DataFrame:
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("review_score").alias("_score"),
        F.count_if(F.col("review_score") <= 2).alias("_low"),
    )
    return agg.select(
        key, F.col("reviews").cast("bigint"),
        round_ratio_double(F.col("_score"), F.col("reviews"), 2).alias("avg_score"),
        _pct(F.col("_low"), F.col("reviews")).alias("low_pct"),
    )


def review_score_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Review counts, mean score and low-score share per product category of the order."""
    order_cats = items.where(F.col("order_id").isNotNull()).join(
        products.select("product_id", "product_category_name"), "product_id", "inner"
    ).select("order_id", "product_category_name").distinct()
    joined = _review_triples(reviews).join(order_cats, "order_id", "inner")
    return _score_summary(joined, "product_category_name")


def review_delay_impact(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean review score by how many days after the promised date the order arrived."""
    facts = order_facts(orders).select("order_id", "delivered", "estimated")
    days = calendar_days("estimated", "delivered")
    bucket = (
        F.when(F.col("delivered").isNull() | F.col("estimated").isNull(), "not_delivered")
        .when(days <= 0, "on_time").when(days <= 3, "1_3").when(days <= 7, "4_7").otherwise("8_plus")
    )
    joined = _review_triples(reviews).join(facts, "order_id", "inner").withColumn("bucket", bucket)
    return _score_summary(joined, "bucket")
