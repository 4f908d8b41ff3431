"""Expose the tables, views and lookups to SQL users of a session.

:func:`register_catalog` creates temporary views for every table (as stored),
for the de-duplicated ``order_lines`` and ``order_list``, and for the two
register views, then defines the key lookups as temporary SQL table
functions. A table function answers one key; called under ``LATERAL`` over a
table of keys, Spark plans it as one join, for example::

    SELECT t.* FROM wanted_orders w, LATERAL order_total(w.order_id) t

``order_total``, ``customer_status``, ``product_stock`` and ``orders_on_date`` answer every
key: an unknown order's total is null, an unknown customer is inactive, an
unknown product's stock is null, and a date without orders has 0. The others return no row for a key with no match;
``LEFT JOIN LATERAL f(w.key) ON true`` keeps such keys with nulls.

``total_of_order``, ``status_of_customer``, ``stock_of_product`` and ``orders_of_date``
return the same answers as single values, for use in any expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.sqltext import LINES_CTE, ORDERS_CTE, net_sql, r2_sql
from ordersight.operators.lookups import customer_order_share, orders_above_average
from ordersight.operators.records import customers_without_orders, orders_with_customer_names
from ordersight.sources.tables import TABLE_NAMES, as_tables, trim_trailing

_NET = ("CAST(unit_price AS DECIMAL(12,2)) * quantity * (1.00 - CAST(discount AS DECIMAL(4,2)))")

# Temporary SQL table functions: name -> (signature, body).
TABLE_FUNCTIONS = {
    "order_total": (
        "(k BIGINT) RETURNS TABLE (order_id BIGINT, total_amount DECIMAL(38,2))",
        f"SELECT q.k, CAST(round(sum({_NET}), 2) AS DECIMAL(38,2)) "
        "FROM (SELECT k AS k) q LEFT JOIN order_lines l ON l.order_id = q.k GROUP BY q.k"),
    "customer_order_history": (
        "(k STRING) RETURNS TABLE (customer_id STRING, order_id BIGINT, order_date DATE, "
        "total_amount DECIMAL(38,2))",
        f"SELECT c.customer_id, o.order_id, o.order_date, CAST(round(sum({_NET}), 2) AS DECIMAL(38,2)) "
        "FROM customers c JOIN order_list o ON o.customer_id = c.customer_id "
        "JOIN order_lines l ON l.order_id = o.order_id "
        "WHERE c.customer_id = k GROUP BY c.customer_id, o.order_id, o.order_date"),
    "product_price_band": (
        "(k STRING) RETURNS TABLE (product_name STRING, category_name STRING, unit_price DECIMAL(12,2), "
        "price_category STRING)",
        "SELECT p.product_name, c.category_name, CAST(p.unit_price AS DECIMAL(12,2)), "
        "CASE WHEN CAST(p.unit_price AS DECIMAL(12,2)) < 10 THEN 'cheap' "
        "WHEN CAST(p.unit_price AS DECIMAL(12,2)) > 50 THEN 'expensive' ELSE 'medium' END "
        "FROM products p JOIN categories c ON c.category_id = p.category_id WHERE p.product_name = k"),
    "customer_status": (
        "(k STRING) RETURNS TABLE (customer_id STRING, status STRING)",
        "SELECT q.k, CASE WHEN count(o.order_id) > 0 THEN 'active' ELSE 'inactive' END "
        "FROM (SELECT k AS k) q LEFT JOIN order_list o ON o.customer_id = q.k GROUP BY q.k"),
    "product_stock": (
        "(k BIGINT) RETURNS TABLE (product_id BIGINT, units_in_stock INT)",
        "SELECT q.k, CAST(max(p.units_in_stock) AS INT) "
        "FROM (SELECT k AS k) q LEFT JOIN products p ON p.product_id = q.k GROUP BY q.k"),
    "orders_on_date": (
        "(k DATE) RETURNS TABLE (order_date DATE, order_count BIGINT)",
        "SELECT q.k, count(o.order_id) "
        "FROM (SELECT k AS k) q LEFT JOIN order_list o ON o.order_date = q.k GROUP BY q.k"),
    "customer_total_spend": (
        "(k BIGINT) RETURNS TABLE (customer_id BIGINT, name STRING, total_amount DECIMAL(38,2))",
        "SELECT c.customer_id, c.name, CAST(sum(o.total_amount) AS DECIMAL(38,2)) "
        "FROM customers_crud c JOIN orders_crud o ON o.customer_id = c.customer_id "
        "WHERE c.customer_id = k GROUP BY c.customer_id, c.name"),
    "customer_order_share": (
        "() RETURNS TABLE (customer_id STRING, company_name STRING, percent_of_total DECIMAL(38,2))",
        "SELECT customer_id, company_name, percent_of_total FROM customer_order_shares"),
    "orders_above_average": (
        "() RETURNS TABLE (order_id BIGINT, sum_order DECIMAL(38,2))",
        "SELECT order_id, sum_order FROM large_orders"),
    "list_customers": (
        "() RETURNS TABLE (customer_id BIGINT, name STRING, email STRING, created_at TIMESTAMP_NTZ)",
        "SELECT customer_id, name, email, created_at FROM customers_crud"),
}

# Temporary SQL functions that return one value for every key: name -> (signature, body).
VALUE_FUNCTIONS = {
    "total_of_order": (
        "(k BIGINT) RETURNS DECIMAL(38,2)",
        f"(SELECT CAST(round(sum({_NET}), 2) AS DECIMAL(38,2)) FROM order_lines WHERE order_id = k)"),
    "status_of_customer": (
        "(k STRING) RETURNS STRING",
        "(SELECT CASE WHEN count(order_id) > 0 THEN 'active' ELSE 'inactive' END FROM order_list "
        "WHERE customer_id = k)"),
    "stock_of_product": (
        "(k BIGINT) RETURNS INT",
        "(SELECT CAST(max(units_in_stock) AS INT) FROM products WHERE product_id = k)"),
    "orders_of_date": (
        "(k DATE) RETURNS BIGINT",
        "(SELECT count(order_id) FROM order_list WHERE order_date = k)"),
}


def register_catalog(source, data_dir=None) -> list[str]:
    """Register views and table functions in the session; returns the names created."""
    t = as_tables(source, data_dir)
    names = []
    for name in TABLE_NAMES:
        t.raw(name).createOrReplaceTempView(name)
        names.append(name)
    # Whole-row DISTINCT here: the same rows as lines() and orders(), in a form
    # that Spark can decorrelate when a table function reads it under LATERAL.
    t.raw("order_details").distinct().createOrReplaceTempView("order_lines")
    (t.raw("order_headers").distinct().withColumn("customer_id", trim_trailing(F.col("customer_id")))
     .createOrReplaceTempView("order_list"))
    orders_with_customer_names(t, view_name="orders_with_customer_names")
    customers_without_orders(t, view_name="customers_without_orders")
    customer_order_share(t).createOrReplaceTempView("customer_order_shares")
    orders_above_average(t).createOrReplaceTempView("large_orders")
    names += ["order_lines", "order_list", "orders_with_customer_names", "customers_without_orders",
              "customer_order_shares", "large_orders"]
    for fn, (signature, body) in (TABLE_FUNCTIONS | VALUE_FUNCTIONS).items():
        t.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {fn}{signature} RETURN {body}")
        names.append(fn)
    return names


def order_line_sheet_sql(source, data_dir=None) -> DataFrame:
    """Every order line with its order's total, customer status, product stock and orders of the day.

    The query is plain SQL over the catalog's single-value functions, as a SQL user
    would write it; they answer unknown and missing keys too.
    """
    t = as_tables(source, data_dir)
    register_catalog(t)
    return t.spark.sql("""
        SELECT l.order_id, l.product_id, total_of_order(l.order_id) AS total_amount,
               status_of_customer(o.customer_id) AS customer_status, stock_of_product(l.product_id) AS units_in_stock,
               orders_of_date(o.order_date) AS orders_that_day
        FROM order_lines l LEFT JOIN order_list o ON o.order_id = l.order_id""")


ORDER_LINE_SHEET_SQL_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
t AS (SELECT order_id, {r2_sql(f"sum({net_sql()})")} AS total FROM l GROUP BY order_id),
d AS (SELECT order_date, count(*) AS n FROM o GROUP BY order_date)
SELECT l.order_id, l.product_id, t.total AS total_amount,
       CASE WHEN o.customer_id IS NULL THEN 'inactive' ELSE 'active' END AS customer_status,
       CAST(p.units_in_stock AS INTEGER) AS units_in_stock, coalesce(d.n, 0) AS orders_that_day
FROM l JOIN t ON t.order_id = l.order_id LEFT JOIN o ON o.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id LEFT JOIN d ON d.order_date = o.order_date
"""
