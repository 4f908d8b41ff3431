"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Each is a single distributed aggregate with a mergeable summary (HyperLogLog++
for distinct counts, a Greenwald-Khanna summary for quantiles), so memory per
group is bounded whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import hour_of, order_totals, r2
from ordersight.sources.tables import as_tables


def approx_distinct_customers_by_month(source, data_dir=None, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customer ids per month (HyperLogLog++, relative
    standard deviation ``rsd``) next to the exact number of orders."""
    t = as_tables(source, data_dir)
    dated = t.orders().where(F.col("order_date").isNotNull())
    return (dated.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"),
                 F.count(F.lit(1)).alias("orders")))


def approx_order_value_quantiles(source, data_dir=None, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of rounded order totals per month.

    The answers are order totals from the data, with a rank error of at most
    1/accuracy of the month's orders.
    """
    t = as_tables(source, data_dir)
    totals = order_totals(t.lines()).select("order_id", r2("net_sum").alias("total"))
    dated = (totals.join(t.orders().select("order_id", "order_date"), "order_id")
             .where(F.col("order_date").isNotNull()))
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (dated.groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("order_year", "order_month", "orders",
                    F.col("q")[0].cast("decimal(38,2)").alias("median"),
                    F.col("q")[1].cast("decimal(38,2)").alias("p90")))


def approx_top_products_by_lines(source, data_dir=None, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all distinct order lines, with their line counts.

    A per-product count is a small aggregate that Spark combines map-side, so
    the counts here are exact (well within any heavy-hitter error bound).
    """
    t = as_tables(source, data_dir)
    counts = t.lines().groupBy("product_id").agg(F.count(F.lit(1)).alias("estimated_lines"))
    total = t.lines().agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("estimated_lines") >= F.lit(share) * total)


APPROX_TOP_PRODUCTS_BY_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details)
SELECT product_id, count(*) AS estimated_lines FROM l
GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM l)
"""


def request_latency_hourly(source, data_dir=None, accuracy: int = 10000) -> DataFrame:
    """Per hour of arrival (received_at truncated to the hour): distinct change
    requests, and the approximate median and 90th percentile, and the exact
    maximum, of the delay from request to arrival in seconds.

    The quantiles are delays from the data with a rank error of at most
    1/accuracy of the hour's requests.
    """
    t = as_tables(source, data_dir)
    delay = F.expr("timestampdiff(SECOND, requested_at, received_at)")
    timed = t.crud_requests().select(hour_of("received_at").alias("arrival_hour"),
                                     delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (timed.groupBy("arrival_hour")
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("q"), F.max("delay").alias("max_delay_s"))
            .select("arrival_hour", "requests", F.col("q")[0].cast("bigint").alias("median_delay_s"),
                    F.col("q")[1].cast("bigint").alias("p90_delay_s"), F.col("max_delay_s").cast("bigint")))
