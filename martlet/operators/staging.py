"""Staging models: raw tables with a key, renamed where needed, never deduplicated.

Each model is one statement, which serves a table at hand and a view alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Orders that have an ``order_id``; the two time columns get short names.
STG_ORDERS = """SELECT order_id, customer_id, order_status, CAST(order_purchase_timestamp AS timestamp_ntz) AS purchase_ts,
       CAST(order_delivered_customer_date AS timestamp_ntz) AS delivered_ts
FROM {shop_orders} WHERE order_id IS NOT NULL"""

#: Lines with an order and a price of at least 0 (a NULL or NaN price drops the line).
STG_ORDER_ITEMS = """SELECT order_id, order_item_id, product_id, seller_id, price, freight_value
FROM {order_items} WHERE order_id IS NOT NULL AND price >= 0 AND NOT isnan(price)"""

#: Customer rows that have a ``customer_id``; the city is not carried.
STG_CUSTOMERS = """SELECT customer_id, customer_unique_id, customer_state, customer_zip_code_prefix
FROM {customers} WHERE customer_id IS NOT NULL"""

MODELS = {"stg_orders": STG_ORDERS, "stg_order_items": STG_ORDER_ITEMS, "stg_customers": STG_CUSTOMERS}


def stg_orders(orders: DataFrame) -> DataFrame:
    return orders.sparkSession.sql(STG_ORDERS, shop_orders=orders)


def stg_order_items(items: DataFrame) -> DataFrame:
    return items.sparkSession.sql(STG_ORDER_ITEMS, order_items=items)


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.sparkSession.sql(STG_CUSTOMERS, customers=customers)
