"""Lookups for a table of keys, and two whole-table shares.

Each lookup answers many keys with one join instead of one query per key.
``keys`` may be a single value, a list of values, a DataFrame holding the key
column, or ``None`` for the natural key set described on each function.
``plans.sql_catalog`` exposes the same lookups as SQL table functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import band, mean_r2, order_totals, pct_r2, price2, r2
from ordersight.functions.sqltext import (LINES_CTE, ORDERS_CTE, mean4_sql, net_sql, pct_sql,
                                          r2_sql)
from ordersight.sources.tables import as_tables, trim_trailing


def key_frame(spark, keys, column: str, dtype: str, default: DataFrame) -> DataFrame:
    """Normalize ``keys`` to a one-column DataFrame named ``column``."""
    if keys is None:
        return default
    if isinstance(keys, DataFrame):
        first = column if column in keys.columns else keys.columns[0]
        return keys.select(F.col(first).cast(dtype).alias(column))
    values = list(keys) if isinstance(keys, (list, tuple, set)) else [keys]
    return spark.createDataFrame([(v,) for v in values], f"{column} {dtype}")


def wanted_rows(stored: DataFrame, column: str | Column, keys) -> DataFrame:
    """The stored rows whose ``column`` is one of ``keys``; all of them without keys.

    Keys given as values become a filter that the scan can use, a table of keys a
    semi join. Either way few rows are left to compare and aggregate.
    """
    value = F.col(column) if isinstance(column, str) else column
    if keys is None:
        return stored
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias("_wanted"))
        return stored.join(wanted, value == F.col("_wanted"), "left_semi")
    return stored.where(value.isin(list(keys) if isinstance(keys, (list, tuple, set)) else [keys]))


def _key_values(frame: DataFrame, keys):
    """``keys`` as :func:`wanted_rows` takes them: the key frame for a table of keys, else the values."""
    return frame if isinstance(keys, DataFrame) else keys


def _has_rows(df: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``df`` with a marker column, for left-join existence flags."""
    return df.select(key).where(F.col(key).isNotNull()).groupBy(key).agg(F.lit(True).alias("_hit"))


def order_total(source, data_dir=None, keys=None) -> DataFrame:
    """Rounded net total per order id; null for an unknown order or one without lines.

    Default keys: every distinct order_id of order_headers.
    """
    t = as_tables(source, data_dir)
    k = key_frame(t.spark, keys, "order_id", "bigint", t.orders().select("order_id"))
    lines = t.lines() if keys is None else t.lines(wanted_rows(t.raw("order_details"), "order_id", _key_values(k, keys)))
    totals = order_totals(lines).select("order_id", "net_sum")
    return k.join(totals, "order_id", "left").select("order_id", r2("net_sum").alias("total_amount"))


ORDER_TOTAL_SQL = f"""
WITH {LINES_CTE},
k AS (SELECT DISTINCT order_id FROM order_headers),
t AS (SELECT order_id, sum({net_sql()}) AS s FROM l GROUP BY order_id)
SELECT k.order_id, {r2_sql("t.s")} AS total_amount
FROM k LEFT JOIN t ON t.order_id = k.order_id
"""


def customer_order_history(source, data_dir=None, keys=None) -> DataFrame:
    """Each key customer's orders that have lines, with date and rounded total.

    Default keys: all customers. Unknown keys give no rows.
    """
    t = as_tables(source, data_dir)
    known = t.customers().select("customer_id")
    k = key_frame(t.spark, keys, "customer_id", "string", known).join(known, "customer_id", "left_semi")
    orders, lines = t.orders(), t.lines()
    if keys is not None:
        headers = wanted_rows(t.raw("order_headers"), trim_trailing(F.col("customer_id")), _key_values(k, keys))
        orders = t.orders(stored=headers)
        lines = t.lines(wanted_rows(t.raw("order_details"), "order_id", headers.select("order_id")))
    totals = order_totals(lines).select("order_id", r2("net_sum").alias("total_amount"))
    orders = orders.select("order_id", "customer_id", "order_date").join(totals, "order_id")
    return (orders.join(k, "customer_id")
            .select("customer_id", "order_id", "order_date", "total_amount"))


CUSTOMER_ORDER_HISTORY_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE}
SELECT c.customer_id, o.order_id, o.order_date, {r2_sql(f"sum({net_sql('l.')})")} AS total_amount
FROM customers c JOIN o ON o.customer_id = c.customer_id JOIN l ON l.order_id = o.order_id
GROUP BY c.customer_id, o.order_id, o.order_date
"""


def product_price_band(source, data_dir=None, keys=None,
                       labels=("cheap", "medium", "expensive"), low=10, high=50) -> DataFrame:
    """Products (by name) with category, list price at 2 places and price band.

    Below ``low`` is cheap, above ``high`` expensive; the bounds and a null
    price are medium. Default keys: all product names. Namesakes give one row each.
    """
    t = as_tables(source, data_dir)
    products = t.products()
    if keys is not None:
        names = key_frame(t.spark, keys, "product_name", "string", None).distinct()
        products = products.join(names, "product_name", "left_semi")
    categories = t.categories().select("category_id", "category_name")
    return (products.join(categories, "category_id")
            .select("product_name", "category_name", price2("unit_price").alias("unit_price"),
                    band(price2("unit_price"), low, high, *labels).alias("price_category")))


PRODUCT_PRICE_BAND_SQL = """
SELECT p.product_name, c.category_name, CAST(p.unit_price AS DECIMAL(12,2)) AS unit_price,
       CASE WHEN CAST(p.unit_price AS DECIMAL(12,2)) < 10 THEN 'cheap'
            WHEN CAST(p.unit_price AS DECIMAL(12,2)) > 50 THEN 'expensive'
            ELSE 'medium' END AS price_category
FROM products p JOIN categories c ON c.category_id = p.category_id
"""


def customer_status(source, data_dir=None, keys=None, labels=("active", "inactive")) -> DataFrame:
    """active if any order header names the customer id, otherwise inactive.

    Default keys: every customer_id of customers; unknown ids are inactive.
    """
    t = as_tables(source, data_dir)
    k = key_frame(t.spark, keys, "customer_id", "string", t.customers().select("customer_id"))
    # Copies of an order don't change who ordered, so none are looked for.
    headers = t.raw("order_headers").select(trim_trailing(F.col("customer_id")).alias("customer_id"))
    ordered = _has_rows(wanted_rows(headers, "customer_id", None if keys is None else _key_values(k, keys)), "customer_id")
    return (k.join(ordered, "customer_id", "left")
            .select("customer_id", F.when(F.col("_hit"), F.lit(labels[0]))
                    .otherwise(F.lit(labels[1])).alias("status")))


CUSTOMER_STATUS_SQL = """
SELECT c.customer_id,
       CASE WHEN EXISTS (SELECT 1 FROM order_headers o WHERE rtrim(o.customer_id) = c.customer_id)
            THEN 'active' ELSE 'inactive' END AS status
FROM customers c
"""


def product_stock(source, data_dir=None, keys=None) -> DataFrame:
    """Units in stock per product id; null when unknown or not recorded.

    Default keys: every distinct product_id on an order line.
    """
    t = as_tables(source, data_dir)
    default = t.raw("order_details").select("product_id").distinct()
    k = key_frame(t.spark, keys, "product_id", "bigint", default)
    stock = t.products().select("product_id", F.col("units_in_stock").cast("int").alias("units_in_stock"))
    return k.join(stock, "product_id", "left").select("product_id", "units_in_stock")


PRODUCT_STOCK_SQL = """
SELECT k.product_id, CAST(p.units_in_stock AS INTEGER) AS units_in_stock
FROM (SELECT DISTINCT product_id FROM order_details) k
LEFT JOIN products p ON p.product_id = k.product_id
"""


def orders_on_date(source, data_dir=None, keys=None, start=dt.date(2019, 1, 1),
                   end=dt.date(2024, 12, 31)) -> DataFrame:
    """Number of orders per calendar date, 0 on dates without orders.

    Default keys: every date from ``start`` to ``end`` inclusive, generated as a
    distributed range of day offsets.
    """
    t = as_tables(source, data_dir)
    days = (end - start).days + 1
    calendar = t.spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("order_date"))
    k = key_frame(t.spark, keys, "order_date", "date", calendar)
    headers = (t.raw("order_headers").where(F.col("order_date").between(start, end)) if keys is None
               else wanted_rows(t.raw("order_headers"), "order_date", _key_values(k, keys)))
    counts = t.orders(stored=headers).groupBy("order_date").agg(F.count(F.lit(1)).alias("n"))
    return k.join(counts, "order_date", "left").select(
        "order_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("order_count"))


ORDERS_ON_DATE_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers),
k AS (SELECT CAST(d AS DATE) AS order_date
      FROM generate_series(DATE '2019-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d))
SELECT k.order_date, count(o.order_id) AS order_count
FROM k LEFT JOIN o ON o.order_date = k.order_date
GROUP BY k.order_date
"""


def customer_order_share(source, data_dir=None) -> DataFrame:
    """Each ordering customer's percentage of all orders (customers by id).

    The denominator counts every order, with or without a known customer.
    """
    t = as_tables(source, data_dir)
    total = t.orders().agg(F.count(F.lit(1))).scalar()
    counts = (t.orders().where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    return (counts.join(t.customers().select("customer_id", "company_name"), "customer_id")
            .select("customer_id", "company_name", pct_r2("n", total).alias("percent_of_total")))


CUSTOMER_ORDER_SHARE_SQL = f"""
WITH {ORDERS_CTE},
total AS (SELECT count(*) AS n FROM o)
SELECT c.customer_id, c.company_name, {pct_sql("count(*)", "any_value(total.n)")} AS percent_of_total
FROM customers c JOIN o ON o.customer_id = c.customer_id CROSS JOIN total
GROUP BY c.customer_id, c.company_name
"""


def orders_above_average(source, data_dir=None) -> DataFrame:
    """Orders whose rounded total is above the rounded mean of unrounded totals."""
    t = as_tables(source, data_dir)
    totals = (order_totals(t.lines()).select("order_id", "net_sum")
              .join(t.orders().select("order_id"), "order_id"))
    threshold = totals.agg(mean_r2(F.sum("net_sum"), F.count(F.lit(1)))).scalar()
    return (totals.select("order_id", r2("net_sum").alias("sum_order"))
            .where(F.col("sum_order") > threshold))


ORDERS_ABOVE_AVERAGE_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
t AS (SELECT o.order_id, sum({net_sql('l.')}) AS s FROM o JOIN l ON l.order_id = o.order_id
      GROUP BY o.order_id),
a AS (SELECT {mean4_sql("sum(s)", "count(*)")} AS v FROM t)
SELECT order_id, {r2_sql("s")} AS sum_order FROM t, a WHERE {r2_sql("s")} > a.v
"""
