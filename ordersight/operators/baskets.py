"""What customers buy together: pairs of products that share orders.

The number of pairs grows with the square of an order's lines, so one order with
thousands of them could keep a single task busy for hours. Orders up to
``ORDER_BLOCK`` products are paired where they lie, without another shuffle. Larger
ones are cut into blocks of about that many products, and every two blocks of
an order are a task's work of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.sources.tables import as_tables

ORDER_BLOCK = 100  # products paired at once


def _small_order_pairs(baskets: DataFrame) -> DataFrame:
    """(product_a, product_b) of orders whose products fit one array; product_a < product_b."""
    products = baskets.groupBy("order_id").agg(F.sort_array(F.collect_list("product_id")).alias("held"))
    return (products.select(F.posexplode("held").alias("at", "product_a"), "held")
            .select("product_a", F.explode(F.expr("slice(held, at + 2, size(held))")).alias("product_b")))


def block_pairs(baskets: DataFrame, block: int = ORDER_BLOCK) -> DataFrame:
    """(order_id, low, high, held): the products of every two blocks of an order, and of every single one.

    ``baskets`` has the columns order_id, product_id and ``products``, the order's number
    of products. ``held`` lists (block, product_id).
    """
    cut = (baskets.withColumn("blocks", F.ceil(F.col("products") / block).cast("int"))
           .withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")))
    return (cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .groupBy("order_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .agg(F.collect_list(F.struct("block", "product_id")).alias("held")))


def _large_order_pairs(baskets: DataFrame, block: int) -> DataFrame:
    """The same pairs for orders of any size. Products of one block meet only where the block is alone."""
    sides = block_pairs(baskets, block)
    first = sides.select("low", "high", F.explode("held").alias("a"), "held")
    return (first.select("low", "high", "a", F.explode("held").alias("b"))
            .where("a.product_id < b.product_id AND (low = high OR a.block != b.block)")
            .select(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b")))


def products_bought_together(source, data_dir=None, block: int = ORDER_BLOCK) -> DataFrame:
    """For every two products with a common order: the number of such orders, and the lift.

    The lift compares that number with what chance would give if the two were
    ordered independently: above 1, they attract each other. Every order that has
    lines counts, also one without a header; quantities play no part.
    """
    t = as_tables(source, data_dir)
    lines = t.lines().select("order_id", "product_id")
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("products"))
    sized = lines.join(sizes, "order_id")
    pairs = (_small_order_pairs(sized.where(F.col("products") <= block))
             .unionAll(_large_order_pairs(sized.where(F.col("products") > block), block))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    holders = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = sizes.count()
    return (pairs.join(holders.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(holders.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together",
                    ((F.col("orders_together") * total).cast("double")
                     / (F.col("orders_a") * F.col("orders_b")).cast("double")).alias("lift")))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_details),
p AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
t AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together,
       CAST(orders_together * (SELECT count(DISTINCT order_id) FROM l) AS DOUBLE) / (a.n * b.n) AS lift
FROM t JOIN p a ON a.product_id = product_a JOIN p b ON b.product_id = product_b
"""
