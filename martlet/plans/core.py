"""Order facts, marts, staging models and the reporting datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.operators import facts, reports, staging
from martlet.plans.sqltext import half_up as _half_up
from martlet.sources.tables import read_table, read_tables


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items = read_tables(spark, data_dir, "shop_orders", "order_items")
    return facts.order_metrics(orders, items)


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir)


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.customer_stats(_metrics(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.monthly_revenue(_metrics(spark, data_dir))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_performance(_metrics(spark, data_dir))


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delivery_quality(_metrics(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_segments(facts.customer_stats(_metrics(spark, data_dir)))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(_metrics(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_growth(facts.monthly_revenue(_metrics(spark, data_dir)))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.data_quality_summary(read_table(spark, data_dir, "shop_orders"))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    items, products = read_tables(spark, data_dir, "order_items", "products")
    return reports.category_performance(items, products, limit=15)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    items, products = read_tables(spark, data_dir, "order_items", "products")
    return reports.category_performance(items, products, limit=10)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_orders(read_table(spark, data_dir, "shop_orders"))


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_order_items(read_table(spark, data_dir, "order_items"))


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stg_customers(read_table(spark, data_dir, "customers"))


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, items = read_tables(spark, data_dir, "shop_orders", "order_items")
    return facts.mart_order_metrics(staging.stg_orders(orders), staging.stg_order_items(items))


def mart_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir)


def mart_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.mart_delivery_quality(_mart(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.  Rounded means use integer
# arithmetic so both engines round the exact value half away from zero.

_ORDER_METRICS_CTE = """
om AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
         CAST(ROUND(SUM(CAST(i.price AS DECIMAL(18,2))), 2) AS DECIMAL(38,2)) AS total_value,
         COUNT(i.order_item_id) AS items_count,
         MIN(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE)) AS delivery_days
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
  GROUP BY 1, 2, 3, 4
)"""


ORDER_METRICS_SQL = f"WITH {_ORDER_METRICS_CTE} SELECT * FROM om"

CUSTOMER_STATS_SQL = f"""WITH {_ORDER_METRICS_CTE}
SELECT customer_id, COUNT(*) AS total_orders,
       CAST(SUM(total_value) AS DECIMAL(38,2)) AS lifetime_value,
       {_half_up('SUM(delivery_days)', 'COUNT(delivery_days)', 1)} AS avg_delivery_days,
       CASE WHEN SUM(total_value) > 500 THEN 'high_value'
            WHEN SUM(total_value) > 100 THEN 'mid_value' ELSE 'low_value' END AS customer_segment
FROM om GROUP BY customer_id"""

MONTHLY_REVENUE_SQL = f"""WITH {_ORDER_METRICS_CTE}
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month,
       CAST(SUM(total_value) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT customer_id) AS unique_customers, COUNT(*) AS total_orders
FROM om GROUP BY 1"""

MONTHLY_PERFORMANCE_SQL = f"""WITH {_ORDER_METRICS_CTE}
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month,
       COUNT(DISTINCT order_id) AS total_orders, COUNT(DISTINCT customer_id) AS unique_customers,
       CAST(SUM(total_value) AS DECIMAL(38,2)) AS revenue,
       {_half_up('SUM(CAST(total_value * 100 AS BIGINT))', '100 * COUNT(total_value)', 2)} AS avg_order_value,
       {_half_up('SUM(delivery_days)', 'COUNT(delivery_days)', 1)} AS avg_delivery_days
FROM om GROUP BY 1"""

DELIVERY_QUALITY_SQL = f"""WITH {_ORDER_METRICS_CTE}
SELECT order_status, COUNT(*) AS orders,
       {_half_up('SUM(delivery_days)', 'COUNT(delivery_days)', 1)} AS avg_delivery_days,
       {_half_up('SUM(CAST(total_value * 100 AS BIGINT))', '100 * COUNT(total_value)', 2)} AS avg_order_value,
       {_half_up('100 * COUNT(*)', '(SELECT COUNT(*) FROM om)', 1)} AS pct_of_total
FROM om GROUP BY 1"""

KPI_SUMMARY_SQL = f"""WITH {_ORDER_METRICS_CTE}
SELECT COUNT(*) AS total_orders,
       {_half_up('SUM(CAST(total_value * 100 AS BIGINT))', '100 * COUNT(total_value)', 2)} AS avg_order_value,
       {_half_up('SUM(delivery_days)', 'COUNT(delivery_days)', 1)} AS avg_delivery_days
FROM om"""

_CATEGORY_SQL = """
WITH c AS (
  SELECT p.product_category_name, COUNT(DISTINCT i.order_id) AS orders,
         SUM(CAST(i.price AS DECIMAL(18,2))) AS rev,
         SUM(CAST(ROUND(i.price * 100) AS BIGINT)) AS cents, COUNT(i.price) AS n
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  WHERE p.product_category_name IS NOT NULL GROUP BY 1
)
SELECT product_category_name, orders, CAST(rev AS DECIMAL(38,2)) AS revenue,
       {avg} AS avg_price,
       {share} AS revenue_share_pct
FROM c ORDER BY revenue DESC, product_category_name LIMIT {limit}"""

CATEGORY_PERFORMANCE_SQL = _CATEGORY_SQL.format(
    avg=_half_up("cents", "100 * n", 2),
    share=_half_up("CAST(rev * 10000 AS HUGEINT)", "CAST((SELECT SUM(rev) FROM c) * 100 AS HUGEINT)", 2),
    limit=15,
)
TOP_CATEGORIES_SQL = _CATEGORY_SQL.format(
    avg=_half_up("cents", "100 * n", 2),
    share=_half_up("CAST(rev * 10000 AS HUGEINT)", "CAST((SELECT SUM(rev) FROM c) * 100 AS HUGEINT)", 2),
    limit=10,
)

STG_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS purchase_ts,
       order_delivered_customer_date AS delivered_ts
FROM shop_orders WHERE order_id IS NOT NULL"""

STG_ORDER_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value
FROM order_items WHERE order_id IS NOT NULL AND price >= 0"""

STG_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_state, customer_zip_code_prefix
FROM customers WHERE customer_id IS NOT NULL"""

_MART_CTE = """
m AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp AS purchase_ts,
         CAST(trunc((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
                    / 86400000000.0) AS INTEGER) AS delivery_days,
         CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS total_value,
         COUNT(i.order_item_id) AS items_count
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
  WHERE o.order_id IS NOT NULL AND i.price >= 0
  GROUP BY 1, 2, 3, 4, 5
)"""

MART_ORDER_METRICS_SQL = f"WITH {_MART_CTE} SELECT * FROM m"

MART_DELIVERY_QUALITY_SQL = f"""WITH {_MART_CTE}
SELECT order_status, COUNT(*) AS orders,
       {_half_up('SUM(delivery_days)', 'COUNT(delivery_days)', 1)} AS avg_delivery_days,
       {_half_up('SUM(CAST(total_value * 100 AS BIGINT))', '100 * COUNT(total_value)', 2)} AS avg_order_value
FROM m GROUP BY 1"""
