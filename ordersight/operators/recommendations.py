"""Products to recommend to each customer.

Everyone is offered the products in most demand that they haven't bought yet.
Demand counts order lines, those of a year ``weight`` times as much as those of
the year after. The weight is learned: of ``WEIGHTS``, the one whose
recommendations would have been bought most often in the last year before the
forecast, had they been made before it.

No list of candidates is made per customer. If the products are numbered by
demand, the k-th one that a customer lacks has the number k plus the number of
products bought that come before it. So it is enough to count, per customer,
how many bought products lie before each of the gaps that are wanted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.keys import number_rows
from ordersight.plans.writes import write_table
from ordersight.session import scratch_dir
from ordersight.sources.tables import as_tables

WEIGHTS = (1.0, 0.7, 0.4)


def by_demand(sold: DataFrame, offered: DataFrame, before: int, weight: float) -> DataFrame:
    """(product_id, place) of the products on offer, by demand before a year, most first, ties to the smaller id."""
    demand = (sold.where(F.col("year") < before).groupBy("product_id")
              .agg(F.sum(F.pow(F.lit(weight), F.lit(before - 1) - F.col("year")) * F.col("lines")).alias("demand")))
    return number_rows(offered.join(demand, "product_id", "left"), [F.col("demand").desc_nulls_last(), "product_id"],
                       out_col="place").select("product_id", "place")


def best_missing(customers: DataFrame, bought: DataFrame, places: DataFrame, top: int) -> DataFrame:
    """(customer_id, rank, product_id): the first ``top`` products by place that each customer hasn't bought.

    ``bought`` has one row per customer and product.
    """
    mine = Window.partitionBy("customer_id").orderBy("place")
    gaps = (bought.join(places, "product_id")
            .select("customer_id", (F.col("place") - F.row_number().over(mine)).alias("lacking_before")).where(F.col("lacking_before") < top))
    skipped = gaps.groupBy("customer_id").agg(
        F.array(*[F.count(F.when(F.col("lacking_before") < k, 1)) for k in range(1, top + 1)]).alias("skipped"))
    none = F.array_repeat(F.lit(0).cast("long"), top)
    return (customers.join(skipped, "customer_id", "left")
            .select("customer_id", F.posexplode(F.coalesce("skipped", none)).alias("at", "before"))
            .select("customer_id", (F.col("at") + 1).alias("rank"), (F.col("at") + 1 + F.col("before")).alias("place"))
            .join(places, "place").select("customer_id", "rank", "product_id"))


def recommend_products(source, data_dir=None, output_dir: str | None = None, top: int = 10) -> DataFrame:
    """Ten products for every customer, learned before the latest year, and whether they were bought in it.

    Customers without orders get the products in most demand. Discontinued
    products are never recommended. Writes ``<output_dir>/recommendations``, and
    ``<output_dir>/hits``: how many were bought in the latest year, and how many of the
    most-ordered products would have been.
    """
    t = as_tables(source, data_dir)
    root = output_dir or scratch_dir(t.spark, "recommendations")
    latest = t.raw("order_headers").agg(F.max(F.year("order_date"))).first()[0] or 0
    customers = t.customers().select("customer_id")
    offered = t.products().where("discontinued = 0").select("product_id")
    lines = write_table(
        t.lines().join(t.orders(where=F.col("order_date").isNotNull())
                       .select("order_id", "customer_id", F.year("order_date").alias("year")), "order_id")
        .groupBy("customer_id", "product_id", "year").agg(F.count(F.lit(1)).alias("lines")), f"{root}/purchases")
    sold = lines.groupBy("product_id", "year").agg(F.sum("lines").alias("lines"))

    def recommended(before: int, weight: float) -> DataFrame:
        bought = lines.where((F.col("year") < before) & F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()
        later = lines.where(F.col("year") == before).select("customer_id", "product_id", F.lit(True).alias("later"))
        return (best_missing(customers, bought, by_demand(sold, offered, before, weight), top)
                .join(later, ["customer_id", "product_id"], "left")
                .select("customer_id", F.col("rank").cast("int"), "product_id", F.coalesce("later", F.lit(False)).alias("bought_later")))

    def hits(rows: DataFrame) -> int:
        return rows.where("bought_later").count()

    weight = max(WEIGHTS, key=lambda w: hits(recommended(latest - 1, w)))
    result = write_table(recommended(latest, weight), f"{root}/recommendations")
    report = [(latest, weight, hits(result), hits(recommended(latest, 1.0)))]
    write_table(t.spark.createDataFrame(report, "year int, weight double, hits long, hits_of_most_ordered long"), f"{root}/hits")
    return result
