"""Sales, customer, fulfilment, payment, review and text analyses over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.operators import persons, planning, sales, sampling, sketches, text, timeseries
from martlet.plans.sqltext import CUSTOMER_FACTS, LINES, ORDER_FACTS, PERSON_ORDERS, half_up, money_sum, month
from martlet.session import scratch_path
from martlet.sources.tables import read_table, read_tables


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.category_monthly_revenue(*read_tables(spark, data_dir, "order_items", "shop_orders", "products"))


def installment_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.installment_cash_flow(*read_tables(spark, data_dir, "payments", "shop_orders"))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.product_abc_classes(read_table(spark, data_dir, "order_items"))


def monthly_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.monthly_value_drift(*read_tables(spark, data_dir, "shop_orders", "payments", "order_items", "products"))


def order_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table as stored, without the column that it is stored by."""
    path = scratch_path(spark, "order_wide_table")
    planning.store_by_month(planning.order_wide_table(
        *read_tables(spark, data_dir, "shop_orders", "order_items", "customers", "payments", "reviews")), path)
    return spark.read.parquet(path).drop("purchase_month")


def seller_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seller_monthly_rank(*read_tables(spark, data_dir, "order_items", "shop_orders"))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_products_per_category(*read_tables(spark, data_dir, "order_items", "products"))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seller_performance(*read_tables(spark, data_dir, "order_items", "shop_orders", "sellers"))


def seller_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.seller_customer_flows(
        *read_tables(spark, data_dir, "order_items", "sellers", "shop_orders", "customers"))


def state_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.state_revenue_rollup(*read_tables(spark, data_dir, "order_items", "shop_orders", "customers"))


def late_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.late_delivery_rate(*read_tables(spark, data_dir, "shop_orders", "customers"))


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.delivery_stage_times(read_table(spark, data_dir, "shop_orders"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.payment_mix(read_table(spark, data_dir, "payments"))


def payments_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.payments_reconciliation(*read_tables(spark, data_dir, "payments", "order_items", "shop_orders"))


def review_score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.review_score_by_category(*read_tables(spark, data_dir, "reviews", "order_items", "products"))


def review_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.review_delay_impact(*read_tables(spark, data_dir, "reviews", "shop_orders"))


def _person_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons.customer_value_by_person(*read_tables(spark, data_dir, "shop_orders", "order_items", "customers"))


def customer_value_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return _person_values(spark, data_dir)


def approx_monthly_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons.approx_monthly_persons(*read_tables(spark, data_dir, "shop_orders", "customers"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons.cohort_retention(*read_tables(spark, data_dir, "shop_orders", "customers"))


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons.repeat_purchase_rate(*read_tables(spark, data_dir, "shop_orders", "customers"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons.rfm_scores(_person_values(spark, data_dir))


def delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.delivery_time_quantiles(*read_tables(spark, data_dir, "shop_orders", "customers"))


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_products(read_table(spark, data_dir, "order_items"))


def sample_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.sample_orders_by_state(*read_tables(spark, data_dir, "shop_orders", "customers"))


def city_name_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.city_name_normalization(read_table(spark, data_dir, "customers"))


def review_text_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.review_text_terms(read_table(spark, data_dir, "reviews"))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.daily_revenue_anomalies(*read_tables(spark, data_dir, "order_items", "shop_orders"))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.category_demand_forecast(
        *read_tables(spark, data_dir, "order_items", "shop_orders", "products"))


# ---------------------------------------------------------------------------
# SQL statements of the same results.
CATEGORY_MONTHLY_REVENUE_SQL = f"""WITH {ORDER_FACTS}, {LINES}
SELECT {month('o.purchase')} AS month, p.product_category_name, {money_sum('l.price')} AS revenue,
       COUNT(*) AS lines, COUNT(DISTINCT l.order_id) AS orders
FROM lines l JOIN ofacts o ON l.order_id = o.order_id
LEFT JOIN products p ON l.product_id = p.product_id
WHERE o.purchase IS NOT NULL GROUP BY 1, 2"""

SELLER_MONTHLY_RANK_SQL = f"""WITH {ORDER_FACTS}, {LINES},
s AS (SELECT {month('o.purchase')} AS month, l.seller_id, {money_sum('l.price')} AS revenue, COUNT(*) AS lines
      FROM lines l JOIN ofacts o ON l.order_id = o.order_id
      WHERE o.purchase IS NOT NULL AND l.seller_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(RANK() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank FROM s)
WHERE rank <= 10"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH l AS (SELECT DISTINCT * FROM order_items),
s AS (SELECT p.product_category_name, l.product_id, {money_sum('l.price')} AS revenue, COUNT(*) AS lines,
             COUNT(DISTINCT l.order_id) AS orders
      FROM l JOIN products p ON l.product_id = p.product_id
      WHERE p.product_category_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(RANK() OVER (PARTITION BY product_category_name ORDER BY revenue DESC) AS INTEGER) AS rank FROM s)
WHERE rank <= 5"""

SELLER_PERFORMANCE_SQL = f"""WITH {ORDER_FACTS}, {LINES},
so AS (SELECT l.seller_id, l.order_id, COUNT(*) AS n, SUM(CAST(price AS DECIMAL(18,2))) AS rev,
              SUM(CAST(freight_value AS DECIMAL(18,2))) AS fr
       FROM lines l WHERE seller_id IS NOT NULL GROUP BY 1, 2),
j AS (SELECT so.*, o.purchase, o.delivered, o.estimated,
             o.purchase IS NOT NULL AND o.delivered IS NOT NULL AS has_d
      FROM so LEFT JOIN ofacts o ON so.order_id = o.order_id)
SELECT j.seller_id, s.seller_state, SUM(n) AS lines, COUNT(*) AS orders,
       CAST(SUM(rev) AS DECIMAL(38,2)) AS revenue, CAST(SUM(fr) AS DECIMAL(38,2)) AS freight,
       COUNT(*) FILTER (WHERE has_d) AS delivered_orders,
       {half_up('SUM(CASE WHEN has_d THEN epoch_us(delivered) - epoch_us(purchase) END)', 'COUNT(*) FILTER (WHERE has_d) * 86400000000', 2)} AS avg_delivery_days,
       {half_up('100 * COUNT(*) FILTER (WHERE has_d AND CAST(delivered AS DATE) > CAST(estimated AS DATE))', 'COUNT(*) FILTER (WHERE has_d)', 2)} AS late_pct
FROM j LEFT JOIN sellers s ON j.seller_id = s.seller_id GROUP BY 1, 2"""

SELLER_CUSTOMER_FLOWS_SQL = f"""WITH {ORDER_FACTS}, {CUSTOMER_FACTS}, {LINES},
st AS (SELECT o.order_id, c.customer_state FROM ofacts o LEFT JOIN cfacts c ON o.customer_id = c.customer_id)
SELECT s.seller_state, st.customer_state, COUNT(*) AS lines, {money_sum('l.price')} AS revenue,
       COUNT(DISTINCT l.order_id) AS orders,
       COALESCE(s.seller_state = st.customer_state, false) AS same_state
FROM lines l LEFT JOIN sellers s ON l.seller_id = s.seller_id LEFT JOIN st ON l.order_id = st.order_id
GROUP BY 1, 2"""

STATE_REVENUE_ROLLUP_SQL = f"""WITH {ORDER_FACTS}, {CUSTOMER_FACTS}, {LINES},
j AS (SELECT l.*, c.customer_state, CAST(year(o.purchase) AS INTEGER) AS yr
      FROM lines l JOIN ofacts o ON l.order_id = o.order_id LEFT JOIN cfacts c ON o.customer_id = c.customer_id)
SELECT CASE GROUPING(customer_state, yr) WHEN 0 THEN 'state_year' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       customer_state, yr AS year, {money_sum('price')} AS revenue, COUNT(DISTINCT order_id) AS orders
FROM j GROUP BY ROLLUP (customer_state, yr)"""

LATE_DELIVERY_RATE_SQL = f"""WITH {ORDER_FACTS}, {CUSTOMER_FACTS},
d AS (SELECT c.customer_state, {month('o.purchase')} AS month,
             CAST(o.delivered AS DATE) > CAST(o.estimated AS DATE) AS late
      FROM ofacts o LEFT JOIN cfacts c ON o.customer_id = c.customer_id
      WHERE o.purchase IS NOT NULL AND o.delivered IS NOT NULL AND o.estimated IS NOT NULL)
SELECT customer_state, month, COUNT(*) AS delivered_orders, COUNT(*) FILTER (WHERE late) AS late_orders,
       {half_up('100 * COUNT(*) FILTER (WHERE late)', 'COUNT(*)', 2)} AS late_pct
FROM d GROUP BY 1, 2"""

DELIVERY_STAGE_TIMES_SQL = f"""WITH {ORDER_FACTS}
SELECT {month('purchase')} AS month, COUNT(*) AS orders,
  {half_up('SUM(epoch_us(approved) - epoch_us(purchase))', 'COUNT(epoch_us(approved) - epoch_us(purchase)) * 3600000000', 2)} AS approval_hours,
  {half_up('SUM(epoch_us(carrier) - epoch_us(approved))', 'COUNT(epoch_us(carrier) - epoch_us(approved)) * 3600000000', 2)} AS carrier_hours,
  {half_up('SUM(epoch_us(delivered) - epoch_us(carrier))', 'COUNT(epoch_us(delivered) - epoch_us(carrier)) * 3600000000', 2)} AS transit_hours
FROM ofacts WHERE purchase IS NOT NULL GROUP BY 1"""

PAYMENT_MIX_SQL = f"""WITH t AS (
  SELECT payment_type, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
         SUM(CAST(payment_value AS DECIMAL(18,2))) AS v, SUM(payment_installments) AS inst
  FROM payments GROUP BY 1)
SELECT payment_type, payments, orders, CAST(v AS DECIMAL(38,2)) AS total_value,
       {half_up('inst', 'payments', 2)} AS avg_installments,
       {half_up('CAST(v * 10000 AS HUGEINT)', 'CAST((SELECT SUM(v) FROM t) * 100 AS HUGEINT)', 2)} AS value_share_pct
FROM t"""

PAYMENTS_RECONCILIATION_SQL = f"""WITH {LINES},
b AS (SELECT order_id, SUM(COALESCE(CAST(price AS DECIMAL(18,2)), 0) + COALESCE(CAST(freight_value AS DECIMAL(18,2)), 0)) AS billed
      FROM lines WHERE order_id IN (SELECT order_id FROM shop_orders) GROUP BY 1),
p AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM payments GROUP BY 1),
u AS (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL UNION SELECT order_id FROM payments),
r AS (SELECT u.order_id, CAST(b.billed AS DECIMAL(38,2)) AS billed, CAST(p.paid AS DECIMAL(38,2)) AS paid,
             CAST(p.paid - b.billed AS DECIMAL(38,2)) AS difference,
             CASE WHEN p.paid IS NULL THEN 'no_payment' WHEN b.billed IS NULL THEN 'no_lines'
                  WHEN p.paid - b.billed > 0.01 THEN 'overpaid' WHEN b.billed - p.paid > 0.01 THEN 'underpaid'
                  ELSE 'matched' END AS status
      FROM u LEFT JOIN b ON u.order_id = b.order_id LEFT JOIN p ON u.order_id = p.order_id)
SELECT * FROM r WHERE status <> 'matched'"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""WITH t AS (SELECT DISTINCT review_id, order_id, review_score FROM reviews),
oc AS (SELECT DISTINCT i.order_id, p.product_category_name FROM order_items i JOIN products p ON i.product_id = p.product_id
       WHERE i.order_id IS NOT NULL)
SELECT oc.product_category_name, COUNT(*) AS reviews, {half_up('SUM(review_score)', 'COUNT(*)', 2)} AS avg_score,
       {half_up('100 * COUNT(*) FILTER (WHERE review_score <= 2)', 'COUNT(*)', 2)} AS low_pct
FROM t JOIN oc ON t.order_id = oc.order_id GROUP BY 1"""

REVIEW_DELAY_IMPACT_SQL = f"""WITH {ORDER_FACTS},
t AS (SELECT DISTINCT review_id, order_id, review_score FROM reviews),
j AS (SELECT t.*, CASE WHEN o.delivered IS NULL OR o.estimated IS NULL THEN 'not_delivered'
        WHEN CAST(o.delivered AS DATE) - CAST(o.estimated AS DATE) <= 0 THEN 'on_time'
        WHEN CAST(o.delivered AS DATE) - CAST(o.estimated AS DATE) <= 3 THEN '1_3'
        WHEN CAST(o.delivered AS DATE) - CAST(o.estimated AS DATE) <= 7 THEN '4_7' ELSE '8_plus' END AS bucket
      FROM t JOIN ofacts o ON t.order_id = o.order_id)
SELECT bucket, COUNT(*) AS reviews, {half_up('SUM(review_score)', 'COUNT(*)', 2)} AS avg_score,
       {half_up('100 * COUNT(*) FILTER (WHERE review_score <= 2)', 'COUNT(*)', 2)} AS low_pct
FROM j GROUP BY 1"""

CUSTOMER_VALUE_BY_PERSON_SQL = f"""WITH {PERSON_ORDERS}, {LINES},
r AS (SELECT order_id, SUM(CAST(price AS DECIMAL(18,2))) AS rev FROM lines GROUP BY 1)
SELECT po.person AS customer_unique_id, COUNT(DISTINCT po.customer_id) AS customer_records, COUNT(*) AS orders,
       CAST(COALESCE(SUM(r.rev), 0) AS DECIMAL(38,2)) AS revenue, MIN(purchase) AS first_purchase,
       MAX(purchase) AS last_purchase
FROM po LEFT JOIN r ON po.order_id = r.order_id GROUP BY 1"""

COHORT_RETENTION_SQL = f"""WITH {PERSON_ORDERS},
p AS (SELECT * FROM po WHERE purchase IS NOT NULL),
f AS (SELECT person, {month('MIN(purchase)')} AS cohort_month FROM p GROUP BY 1),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1),
a AS (SELECT f.cohort_month,
             CAST((year(p.purchase) - year(f.cohort_month)) * 12 + month(p.purchase) - month(f.cohort_month) AS INTEGER) AS months_since,
             COUNT(DISTINCT p.person) AS active_persons
      FROM p JOIN f ON p.person = f.person GROUP BY 1, 2)
SELECT a.cohort_month, months_since, active_persons, cohort_size,
       {half_up('100 * active_persons', 'cohort_size', 2)} AS retention_pct
FROM a JOIN sz ON a.cohort_month = sz.cohort_month"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {PERSON_ORDERS},
p AS (SELECT * FROM po WHERE purchase IS NOT NULL),
f AS (SELECT person, MIN(purchase) AS first FROM p GROUP BY 1),
g AS (SELECT f.person, f.first, MAX(CASE WHEN epoch_us(p.purchase) - epoch_us(f.first) > 0
             AND epoch_us(p.purchase) - epoch_us(f.first) <= 90 * 86400000000 THEN 1 ELSE 0 END) AS again
      FROM f JOIN p ON f.person = p.person GROUP BY 1, 2)
SELECT {month('first')} AS cohort_month, COUNT(*) AS persons, SUM(again) AS repeat_persons,
       {half_up('100 * SUM(again)', 'COUNT(*)', 2)} AS repeat_pct
FROM g GROUP BY 1"""

RFM_SCORES_SQL = f"""WITH {PERSON_ORDERS}, {LINES},
r AS (SELECT order_id, SUM(CAST(price AS DECIMAL(18,2))) AS rev FROM lines GROUP BY 1),
v AS (SELECT po.person, COUNT(*) AS frequency, CAST(COALESCE(SUM(r.rev), 0) AS DECIMAL(38,2)) AS monetary,
             MAX(purchase) AS last_purchase
      FROM po LEFT JOIN r ON po.order_id = r.order_id GROUP BY 1),
m AS (SELECT person, CAST(trunc((epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(last_purchase)) / 86400000000.0) AS INTEGER) AS recency_days,
             frequency, monetary FROM v WHERE last_purchase IS NOT NULL),
s AS (SELECT *, COUNT(*) OVER () AS n,
             RANK() OVER (ORDER BY frequency) - 1 AS sf, RANK() OVER (ORDER BY monetary) - 1 AS sm,
             RANK() OVER (ORDER BY recency_days DESC) - 1 AS sr FROM m)
SELECT person AS customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * sr / n) AS INTEGER) AS r_score, CAST(1 + floor(5 * sf / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * sm / n) AS INTEGER) AS m_score,
       CAST((1 + floor(5 * sr / n)) * 100 + (1 + floor(5 * sf / n)) * 10 + 1 + floor(5 * sm / n) AS INTEGER) AS rfm
FROM s"""

HEAVY_HITTER_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) AS approx_lines FROM order_items WHERE product_id IS NOT NULL GROUP BY 1
HAVING COUNT(*) >= 0.005 * (SELECT COUNT(*) FROM order_items WHERE product_id IS NOT NULL)"""

# Exact figures that the approximate and sampled queries are held against.
PERSON_MONTHS_EXACT_SQL = f"""WITH {PERSON_ORDERS}
SELECT {month('purchase')} AS month, COUNT(DISTINCT person) FROM po WHERE purchase IS NOT NULL GROUP BY 1"""

DELIVERY_HOURS_SQL = f"""WITH {ORDER_FACTS}, {CUSTOMER_FACTS}
SELECT c.customer_state, (epoch_us(o.delivered) - epoch_us(o.purchase)) / 3600000000.0 AS h
FROM ofacts o LEFT JOIN cfacts c ON o.customer_id = c.customer_id
WHERE o.purchase IS NOT NULL AND o.delivered IS NOT NULL"""

STATE_POPULATION_SQL = f"""WITH {ORDER_FACTS}, {CUSTOMER_FACTS}
SELECT c.customer_state, COUNT(*) FROM ofacts o LEFT JOIN cfacts c ON o.customer_id = c.customer_id GROUP BY 1"""

DAILY_REVENUE_SQL = f"""WITH {ORDER_FACTS}, {LINES}
SELECT CAST(o.purchase AS DATE) AS day, COALESCE(SUM(CAST(l.price AS DECIMAL(18,2))), 0) AS rev
FROM lines l JOIN ofacts o ON l.order_id = o.order_id WHERE o.purchase IS NOT NULL GROUP BY 1"""


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from martlet.operators import models
    return models.late_delivery_scores(*read_tables(spark, data_dir, "shop_orders", "order_items", "customers",
                                                    "sellers", "products"))


def low_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from martlet.operators import models
    return models.low_review_scores(*read_tables(spark, data_dir, "reviews", "shop_orders", "order_items",
                                                 "payments"))


def customer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from martlet.operators import models
    return models.rfm_clusters(_person_values(spark, data_dir))

INSTALLMENT_CASH_FLOW_SQL = f"""WITH {ORDER_FACTS},
p AS (SELECT CAST(date_trunc('month', purchase) AS TIMESTAMP) AS month, payment_type, GREATEST(payment_installments, 1) AS n,
             CAST(round(payment_value * 100) AS BIGINT) AS cents FROM payments LEFT JOIN ofacts USING (order_id)),
parts AS (SELECT *, UNNEST(generate_series(1, n)) AS i FROM p)
SELECT CAST(month + to_months(CAST(i - 1 AS INTEGER)) AS TIMESTAMP) AS due_month, payment_type, COUNT(*) AS parts,
       SUM(cents // n + CASE WHEN i = 1 THEN cents - n * (cents // n) ELSE 0 END) / 100.0 AS amount
FROM parts GROUP BY 1, 2"""

PRODUCT_ABC_CLASSES_SQL = f"""WITH r AS (
  SELECT product_id, COALESCE({money_sum("price")}, 0) AS revenue
  FROM (SELECT DISTINCT * FROM order_items WHERE product_id IS NOT NULL) GROUP BY 1),
s AS (SELECT *, COALESCE(SUM(GREATEST(revenue, 0)) OVER (ORDER BY revenue DESC GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             SUM(GREATEST(revenue, 0)) OVER () AS total FROM r)
SELECT product_id, revenue, 100.0 * before / NULLIF(total, 0) AS share_before,
       CASE WHEN revenue <= 0 OR total = 0 THEN 'C' WHEN 100 * before < 80 * total THEN 'A' WHEN 100 * before < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM s"""

MONTHLY_VALUE_DRIFT_SQL = f"""WITH {ORDER_FACTS},
m AS (SELECT order_id, CAST(date_trunc('month', purchase) AS TIMESTAMP) AS month FROM ofacts WHERE purchase IS NOT NULL),
v AS (SELECT 'order_status' AS column_name, month, order_status AS value FROM shop_orders JOIN m USING (order_id)
      UNION ALL SELECT 'payment_type', month, payment_type FROM payments JOIN m USING (order_id)
      UNION ALL SELECT 'product_category_name', month, product_category_name
                FROM order_items JOIN m USING (order_id) LEFT JOIN products USING (product_id)),
t AS (SELECT column_name, month, COUNT(*) AS rows, LAG(month) OVER (PARTITION BY column_name ORDER BY month) AS before FROM v GROUP BY 1, 2),
c AS (SELECT v.column_name, v.month, value, COUNT(*) / ANY_VALUE(CAST(rows AS DOUBLE)) AS share FROM v JOIN t USING (column_name, month) GROUP BY 1, 2, 3),
every AS (SELECT DISTINCT column_name, value FROM c)
SELECT t.column_name, t.month, t.rows, SUM(ABS(COALESCE(a.share, 0) - COALESCE(b.share, 0))) / 2 AS drift,
       COUNT(*) FILTER (WHERE a.share > 0 AND NOT EXISTS (
         SELECT 1 FROM c o WHERE o.column_name = t.column_name AND o.value IS NOT DISTINCT FROM every.value AND o.month < t.month)) AS new_values
FROM t JOIN every USING (column_name)
LEFT JOIN c a ON a.column_name = t.column_name AND a.month = t.month AND a.value IS NOT DISTINCT FROM every.value
LEFT JOIN c b ON b.column_name = t.column_name AND b.month = t.before AND b.value IS NOT DISTINCT FROM every.value
WHERE t.before IS NOT NULL GROUP BY 1, 2, 3"""

ORDER_WIDE_TABLE_SQL = f"""WITH {ORDER_FACTS}, {CUSTOMER_FACTS}, {LINES},
st AS (SELECT order_id, arg_min(order_status, (-CASE order_status WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3
         WHEN 'processing' THEN 3 WHEN 'shipped' THEN 4 WHEN 'delivered' THEN 5 WHEN 'canceled' THEN 5 WHEN 'unavailable' THEN 5 ELSE 0 END,
         order_status)) AS order_status FROM shop_orders WHERE order_status IS NOT NULL GROUP BY 1),
l AS (SELECT order_id, COUNT(*) AS lines, COUNT(DISTINCT product_id) AS products, COUNT(DISTINCT seller_id) AS sellers,
             {money_sum("price")} AS revenue, {money_sum("freight_value")} AS freight FROM lines GROUP BY 1),
p AS (SELECT order_id, {money_sum("payment_value")} AS paid FROM payments GROUP BY 1),
r AS (SELECT order_id, COUNT(*) AS reviews, AVG(review_score) AS avg_score
      FROM (SELECT DISTINCT review_id, order_id, review_score FROM reviews) GROUP BY 1)
SELECT o.order_id, order_status, customer_id, customer_state, purchase, delivered, estimated, COALESCE(lines, 0), COALESCE(products, 0),
       COALESCE(sellers, 0), COALESCE(revenue, 0), COALESCE(freight, 0), COALESCE(paid, 0), COALESCE(reviews, 0), avg_score
FROM ofacts o LEFT JOIN st USING (order_id) LEFT JOIN cfacts USING (customer_id) LEFT JOIN l USING (order_id)
LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)"""
