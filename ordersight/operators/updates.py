"""Bulk updates that return (and write) the whole next state of a table.

Each update is one set-based plan: the rows to change are found with an
aggregate or a semi join, and the table is rebuilt with a left join carrying a
match flag, so unmatched rows keep their values and the row count never
changes. Keys of the update side are unique, so the join cannot multiply rows.
The result is written to a new path (the input is never overwritten) and the
returned DataFrame reads that written table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import disc2, net, price2, r2, year_bounds
from ordersight.functions.sqltext import LINES_CTE, ORDERS_CTE, net_sql
from ordersight.plans.writes import write_table
from ordersight.session import scratch_dir
from ordersight.sources.tables import as_tables


def _persist(df: DataFrame, output_path: str | None, label: str) -> DataFrame:
    path = output_path or scratch_dir(df.sparkSession, label)
    return write_table(df, path)


def _factor(percent) -> F.Column:
    return F.lit(Decimal(1) + Decimal(str(percent)) / Decimal(100))


def repriced_products(t, category_id: int, percent) -> DataFrame:
    """products with list prices of one category scaled by (1 + percent/100).

    Prices become exact decimal(12,4): the stored price at 2 places times the factor.
    """
    price = price2("unit_price")
    new_price = F.when(F.col("category_id") == F.lit(category_id), price * _factor(percent)).otherwise(price)
    return t.products().withColumn("unit_price", new_price.cast("decimal(12,4)"))


def reprice_category(source, data_dir=None, category_id: int = 2, percent=5,
                     output_path: str | None = None) -> DataFrame:
    """Raise one category's list prices by a percentage; write and return products."""
    t = as_tables(source, data_dir)
    written = _persist(repriced_products(t, category_id, percent), output_path, "products-repriced")
    return written.select("product_id", "unit_price")


REPRICE_CATEGORY_SQL = """
SELECT product_id,
       CAST(CASE WHEN category_id = 2 THEN CAST(unit_price AS DECIMAL(12,2)) * 1.05
                 ELSE CAST(unit_price AS DECIMAL(12,2)) END AS DECIMAL(12,4)) AS unit_price
FROM products
"""


def _top_customer(t):
    """The known customer on the most distinct orders, ties to the smallest id (scalar)."""
    counts = (t.orders().where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
              .join(t.customers().select("customer_id"), "customer_id", "left_semi"))
    return counts.orderBy(F.desc("n"), F.asc("customer_id")).limit(1).select("customer_id").scalar()


def shifted_discounts(t, customer_id=None, points: int = -5) -> DataFrame:
    """Distinct lines with the customer's discounts shifted by ``points``/100, floored at 0.

    Other lines keep their discount at 2 places. Default customer: the one with
    the most orders.
    """
    cust = F.lit(customer_id) if customer_id is not None else _top_customer(t)
    theirs = (t.orders().where(F.col("customer_id") == cust)
              .select("order_id", F.lit(True).alias("_hit")))
    shifted = F.greatest(disc2() + F.lit(Decimal(points) / Decimal(100)), F.lit(Decimal("0.00")))
    return (t.lines().join(theirs, "order_id", "left")
            .withColumn("discount", F.when(F.col("_hit"), shifted).otherwise(disc2())
                        .cast("decimal(5,2)"))
            .drop("_hit"))


def shift_customer_discount(source, data_dir=None, customer_id=None, points: int = -5,
                            output_path: str | None = None) -> DataFrame:
    """Shift one customer's line discounts by percentage points; write and return the lines."""
    t = as_tables(source, data_dir)
    written = _persist(shifted_discounts(t, customer_id, points), output_path, "lines-discount-shifted")
    return written.select("order_id", "product_id", "discount")


SHIFT_CUSTOMER_DISCOUNT_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
top AS (SELECT o.customer_id FROM o JOIN customers c ON c.customer_id = o.customer_id
        GROUP BY o.customer_id ORDER BY count(*) DESC, o.customer_id LIMIT 1),
theirs AS (SELECT order_id FROM o WHERE customer_id = (SELECT customer_id FROM top))
SELECT l.order_id, l.product_id,
       CAST(CASE WHEN l.order_id IN (SELECT order_id FROM theirs)
                 THEN greatest(CAST(l.discount AS DECIMAL(4,2)) - 0.05, 0)
                 ELSE CAST(l.discount AS DECIMAL(4,2)) END AS DECIMAL(5,2)) AS discount
FROM l
"""


def stock_after_orders(t, order_ids: DataFrame | None = None) -> DataFrame:
    """products with the ordered quantities of ``order_ids`` taken from stock, not below 0.

    Default orders: those dated on the latest order date. A product with a null
    stock that is ordered ends at 0; products not ordered keep their stock.
    """
    if order_ids is None:
        latest = t.raw("order_headers").agg(F.max("order_date")).scalar()
        order_ids = t.orders(where=F.col("order_date") == latest).select("order_id")
    qty = (t.lines().join(order_ids.select("order_id"), "order_id", "left_semi")
           .groupBy("product_id").agg(F.sum("quantity").alias("_q")))
    stock = F.col("units_in_stock").cast("int")
    new_stock = F.when(F.col("_q").isNotNull(),
                       F.greatest(F.coalesce(stock, F.lit(0)) - F.col("_q"), F.lit(0))).otherwise(stock)
    return (t.products().join(qty, "product_id", "left")
            .withColumn("units_in_stock", new_stock.cast("int")).drop("_q"))


def deduct_stock(source, data_dir=None, order_ids: DataFrame | None = None,
                 output_path: str | None = None) -> DataFrame:
    """Subtract a set of orders' quantities from stock; write and return products."""
    t = as_tables(source, data_dir)
    written = _persist(stock_after_orders(t, order_ids), output_path, "products-stock")
    return written.select("product_id", "units_in_stock")


DEDUCT_STOCK_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
q AS (SELECT l.product_id, sum(l.quantity) AS q FROM l
      WHERE l.order_id IN (SELECT order_id FROM o WHERE order_date = (SELECT max(order_date) FROM o))
      GROUP BY l.product_id)
SELECT p.product_id,
       CAST(CASE WHEN q.q IS NOT NULL THEN greatest(coalesce(p.units_in_stock, 0) - q.q, 0)
                 ELSE p.units_in_stock END AS INTEGER) AS units_in_stock
FROM products p LEFT JOIN q ON q.product_id = p.product_id
"""


def rewarded_discounts(t, threshold=5000, step="0.05") -> DataFrame:
    """Distinct lines; lines of customers whose rounded net spend exceeds ``threshold``
    get ``step`` added to the discount (no cap)."""
    per_customer = (t.lines().join(t.orders().select("order_id", "customer_id"), "order_id")
                    .groupBy("customer_id").agg(F.sum(net()).alias("s")))
    winners = (per_customer.where(r2("s") > F.lit(threshold))
               .join(t.customers().select("customer_id"), "customer_id", "left_semi")
               .select("customer_id"))
    their_orders = (t.orders().join(winners, "customer_id", "left_semi")
                    .select("order_id", F.lit(True).alias("_hit")))
    return (t.lines().join(their_orders, "order_id", "left")
            .withColumn("discount", F.when(F.col("_hit"), disc2() + F.lit(Decimal(str(step))))
                        .otherwise(disc2()).cast("decimal(5,2)"))
            .drop("_hit"))


def reward_big_spenders(source, data_dir=None, threshold=5000, step="0.05",
                        output_path: str | None = None) -> DataFrame:
    """Add discount points on every line of big-spending customers; write and return lines."""
    t = as_tables(source, data_dir)
    written = _persist(rewarded_discounts(t, threshold, step), output_path, "lines-rewarded")
    return written.select("order_id", "product_id", "discount")


REWARD_BIG_SPENDERS_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
w AS (SELECT c.customer_id FROM customers c JOIN o ON o.customer_id = c.customer_id
      JOIN l ON l.order_id = o.order_id
      GROUP BY c.customer_id HAVING round(sum({net_sql('l.')}), 2) > 5000),
theirs AS (SELECT order_id FROM o WHERE customer_id IN (SELECT customer_id FROM w))
SELECT l.order_id, l.product_id,
       CAST(CASE WHEN l.order_id IN (SELECT order_id FROM theirs)
                 THEN CAST(l.discount AS DECIMAL(4,2)) + 0.05
                 ELSE CAST(l.discount AS DECIMAL(4,2)) END AS DECIMAL(5,2)) AS discount
FROM l
"""


def slow_products(t, fewer_than: int = 10) -> DataFrame:
    """product_id and line count of products with 1 to fewer_than-1 lines in the latest year."""
    latest_year = t.raw("order_headers").agg(F.max(F.year("order_date"))).scalar()
    lo, hi = year_bounds(latest_year)
    in_year = t.orders(where=(F.col("order_date") >= lo) & (F.col("order_date") < hi)).select("order_id")
    return (t.lines().join(in_year, "order_id", "left_semi")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_in_year"))
            .where(F.col("lines_in_year") < fewer_than))


def marked_down_products(t, slow: DataFrame, factor="0.9") -> DataFrame:
    price = price2("unit_price")
    flagged = slow.select("product_id", F.lit(True).alias("_hit"))
    return (t.products().join(flagged, "product_id", "left")
            .withColumn("unit_price", F.when(F.col("_hit"), price * F.lit(Decimal(str(factor))))
                        .otherwise(price).cast("decimal(12,4)"))
            .drop("_hit"))


def markdown_slow_products(source, data_dir=None, fewer_than: int = 10, factor="0.9",
                           output_dir: str | None = None) -> DataFrame:
    """Cut list prices of products with few lines in the latest year.

    Writes the updated products table and the list of marked-down products
    (``<output_dir>/products`` and ``<output_dir>/marked_down``).
    """
    t = as_tables(source, data_dir)
    root = output_dir or scratch_dir(t.spark, "products-markdown")
    slow = write_table(slow_products(t, fewer_than), f"{root}/marked_down")
    written = write_table(marked_down_products(t, slow, factor), f"{root}/products")
    return written.select("product_id", "unit_price")


MARKDOWN_SLOW_PRODUCTS_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
s AS (SELECT l.product_id FROM l JOIN o ON o.order_id = l.order_id
      WHERE year(o.order_date) = (SELECT max(year(order_date)) FROM o)
      GROUP BY l.product_id HAVING count(*) < 10)
SELECT p.product_id,
       CAST(CASE WHEN p.product_id IN (SELECT product_id FROM s)
                 THEN CAST(p.unit_price AS DECIMAL(12,2)) * 0.9
                 ELSE CAST(p.unit_price AS DECIMAL(12,2)) END AS DECIMAL(12,4)) AS unit_price
FROM products p
"""

MAX_AMOUNT = Decimal("99999999.99")


def scaled_orders(t, percent=30, customer_id=None) -> DataFrame:
    """orders_crud with one customer's amounts × (1 + percent/100), at 2 places
    (held as decimal(20,2) until checked)."""
    cust = (F.lit(customer_id) if customer_id is not None
            else t.orders_crud().agg(F.min("customer_id")).scalar())
    scaled = F.round(F.col("total_amount") * _factor(percent), 2).cast("decimal(20,2)")
    return t.orders_crud().withColumn(
        "total_amount", F.when(F.col("customer_id") == cust, scaled)
        .otherwise(F.col("total_amount").cast("decimal(20,2)")))


def scale_customer_orders(source, data_dir=None, percent=30, customer_id=None,
                          output_path: str | None = None) -> DataFrame:
    """Scale one register customer's order amounts; check, write and return orders_crud.

    Fails, writing nothing, if a new amount is negative or does not fit decimal(10,2).
    """
    t = as_tables(source, data_dir)
    updated = scaled_orders(t, percent, customer_id)
    bad = updated.where((F.col("total_amount") < 0) | (F.col("total_amount") > F.lit(MAX_AMOUNT)))
    if not bad.isEmpty():
        raise ValueError("scaled amounts must be non-negative and fit decimal(10,2)")
    out = updated.withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    written = _persist(out, output_path, "orders-crud-scaled")
    return written.select("order_id", "customer_id", "total_amount")


SCALE_CUSTOMER_ORDERS_SQL = """
SELECT order_id, customer_id,
       CAST(CASE WHEN customer_id = (SELECT min(customer_id) FROM orders_crud)
                 THEN round(total_amount * 1.30, 2) ELSE total_amount END AS DECIMAL(10,2)) AS total_amount
FROM orders_crud
"""
