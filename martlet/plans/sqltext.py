"""Shared pieces of the plain-SQL statements (DuckDB dialect) beside the queries."""

from __future__ import annotations


def half_up(num: str, den: str, scale: int) -> str:
    """SQL for num/den rounded half away from zero, for integral num and den (NULL on 0)."""
    unit = 10 ** scale
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL ELSE SIGN({num}) * SIGN({den}) * "
        f"((2 * ABS(CAST({num} AS HUGEINT)) * {unit} + ABS({den})) // (2 * ABS(CAST({den} AS HUGEINT))))"
        f" / {unit}.0 END)"
    )


def month(ts: str) -> str:
    return f"CAST(date_trunc('month', {ts}) AS TIMESTAMP)"


def money_sum(col: str) -> str:
    return f"CAST(SUM(CAST({col} AS DECIMAL(18,2))) AS DECIMAL(38,2))"


ORDER_FACTS = """ofacts AS (
  SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_purchase_timestamp) AS purchase,
         MIN(order_approved_at) AS approved, MIN(order_delivered_carrier_date) AS carrier,
         MAX(order_delivered_customer_date) AS delivered, MIN(order_estimated_delivery_date) AS estimated
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1)"""

CUSTOMER_FACTS = """cfacts AS (
  SELECT customer_id, MIN(customer_state) AS customer_state, MIN(customer_unique_id) AS person
  FROM customers WHERE customer_id IS NOT NULL GROUP BY 1)"""

LINES = "lines AS (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL)"

PERSON_ORDERS = f"""{ORDER_FACTS}, {CUSTOMER_FACTS},
po AS (SELECT o.*, c.person FROM ofacts o JOIN cfacts c ON o.customer_id = c.customer_id
       WHERE c.person IS NOT NULL)"""
