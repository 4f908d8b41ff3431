"""Sharing what orders have in common: stock among the orders that wait for it, freight among an order's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.keys import prefix_sum
from ordersight.functions.measures import net, price2
from ordersight.functions.sqltext import LINES_CTE, net_sql
from ordersight.sources.tables import as_tables


def backlog_stock_allocation(source, data_dir=None) -> DataFrame:
    """Units that every line of an unshipped order gets from present stock, and whether its order can ship whole.

    A product's lines are served by order date, undated ones last, then by order
    id. Each gets what it asks for as long as stock lasts; a line keeps its units
    even if another line holds its order back. Missing or negative stock and
    unknown products count as no stock, negative quantities ask for nothing.

    What a line finds left follows from the units asked for before it. These
    running sums are taken over ranges of lines that end anywhere, also within a
    product, so a product on a tenth of all lines is shared out by many tasks.
    """
    t = as_tables(source, data_dir)
    waiting = t.orders(where=F.col("shipped_date").isNull()).select("order_id", "order_date")
    stock = t.products().select("product_id", F.greatest("units_in_stock", F.lit(0)).cast("long").alias("stock"))
    lines = (t.lines().select("order_id", "product_id", F.col("quantity").cast("int").alias("quantity"))
             .join(waiting, "order_id").withColumn("asked", F.greatest("quantity", F.lit(0))))
    queued = prefix_sum(lines, ["product_id"], [F.col("order_date").asc_nulls_last(), "order_id"], "asked", "ahead")
    left = F.greatest(F.coalesce("stock", F.lit(0)) - F.col("ahead"), F.lit(0))
    served = (queued.join(stock, "product_id", "left")
              .withColumn("allocated", F.least("asked", left).cast("int")))
    whole = served.groupBy("order_id").agg(F.min(F.col("allocated") == F.col("asked")).alias("ships_whole"))
    return (served.join(whole, "order_id")
            .select("order_id", "product_id", "order_date", "quantity", "allocated", "ships_whole"))


BACKLOG_STOCK_ALLOCATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM order_headers WHERE shipped_date IS NULL),
l AS (SELECT DISTINCT order_id, product_id, quantity FROM order_details),
q AS (SELECT l.*, o.order_date, greatest(l.quantity, 0) AS asked,
             greatest(coalesce(p.units_in_stock, 0), 0) AS stock,
             coalesce(sum(greatest(l.quantity, 0)) OVER (
               PARTITION BY l.product_id ORDER BY o.order_date NULLS LAST, l.order_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
      FROM l JOIN o ON o.order_id = l.order_id LEFT JOIN products p ON p.product_id = l.product_id),
s AS (SELECT *, least(asked, greatest(stock - ahead, 0)) AS allocated FROM q)
SELECT order_id, product_id, order_date, CAST(quantity AS INTEGER) AS quantity, CAST(allocated AS INTEGER) AS allocated,
       bool_and(allocated = asked) OVER (PARTITION BY order_id) AS ships_whole
FROM s
"""


def freight_per_order_line(source, data_dir=None) -> DataFrame:
    """Each order's freight spread over its lines in proportion to their net amounts, to the cent.

    Shares are rounded down; the cents left over go to the lines that lost most,
    ties to the smaller product id, so that an order's shares add up to its
    freight exactly. Negative amounts weigh nothing. If no line has an amount above 0,
    all weigh the same. Missing and negative freight counts as 0.

    Amounts are compared as whole numbers of 1/10000, so no share depends on how a
    quotient was rounded.
    """
    t = as_tables(source, data_dir)
    cents = (F.greatest(F.coalesce(price2("freight"), F.lit(0)), F.lit(0)) * 100).cast("decimal(18,0)")
    orders = t.orders().select("order_id", cents.alias("cents"))
    order = Window.partitionBy("order_id")
    weight = F.greatest(F.col("net") * 10000, F.lit(0)).cast("decimal(20,0)")
    lines = (t.lines().select("order_id", "product_id", net().cast("decimal(20,4)").alias("net")).join(orders, "order_id")
             .withColumn("weight", weight)
             .withColumn("weight", F.when(F.sum("weight").over(order) > 0, F.col("weight")).otherwise(F.lit(1)))
             .withColumn("total", F.sum("weight").over(order)))
    shared = (lines.withColumn("share", F.expr("cents * weight div total")).withColumn("lost", F.expr("cents * weight % total"))
              .withColumn("left_over", F.col("cents") - F.sum("share").over(order))
              .withColumn("turn", F.row_number().over(order.orderBy(F.desc("lost"), "product_id"))))
    extra = F.when(F.col("turn") <= F.col("left_over"), 1).otherwise(0)
    return shared.select("order_id", "product_id", "net", ((F.col("share") + extra).cast("decimal(38,2)") / 100)
                         .cast("decimal(38,2)").alias("freight"))


FREIGHT_PER_ORDER_LINE_SQL = f"""
WITH {LINES_CTE},
o AS (SELECT DISTINCT order_id, CAST(greatest(coalesce(CAST(freight AS DECIMAL(12,2)), 0), 0) * 100 AS HUGEINT) AS cents
      FROM order_headers),
n AS (SELECT order_id, product_id, CAST({net_sql()} AS DECIMAL(20,4)) AS net, cents,
             CAST(greatest({net_sql()}, 0) * 10000 AS HUGEINT) AS w FROM l JOIN o USING (order_id)),
w AS (SELECT * REPLACE (CASE WHEN sum(w) OVER (PARTITION BY order_id) > 0 THEN w ELSE 1 END AS w) FROM n),
t AS (SELECT *, CAST(sum(w) OVER (PARTITION BY order_id) AS HUGEINT) AS total FROM w),
s AS (SELECT *, cents * w // total AS share, cents * w % total AS lost FROM t)
SELECT order_id, product_id, net,
       CAST((share + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, product_id)
                               <= cents - sum(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END) * 0.01 AS DECIMAL(38,2)) AS freight
FROM s
"""
