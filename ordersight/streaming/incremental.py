"""Incremental revenue tables kept current as order lines arrive.

Arriving line files are read as a stream. Each micro-batch

1. joins its lines to the order headers and computes each line's exact net;
2. appends to a line store (Parquet, partitioned by order year and month) only
   the lines the store does not hold yet, comparing keys within the touched
   month partitions alone;
3. recomputes the report rows of the touched months from the store and
   replaces just those partitions of the report table (dynamic partition
   overwrite).

A line that arrives before its order header waits in a table of its own and is
tried again at the end of every run. Late lines with old dates land in their own
month and refresh it. Replaying a
micro-batch after a failure appends nothing new and rewrites the same
partitions, and the stream's checkpoint skips files already processed, so the
result does not depend on how the input was split into runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.measures import net, r2
from ordersight.session import scratch_dir
from ordersight.sources.tables import Tables, schema_of
from ordersight.streaming.sources import run_to_completion, stream_table

STORE_SCHEMA = ("order_id bigint, product_id bigint, order_date date, quantity smallint, "
                "net decimal(24,4), order_year int, order_month int")
MONTH = ["order_year", "order_month"]


class LineStore:
    """De-duplicated lines with their order date and net, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.waiting_path = f"{path}-waiting"
        empty = spark.createDataFrame([], STORE_SCHEMA)
        empty.write.mode("ignore").partitionBy(*MONTH).parquet(path)
        spark.createDataFrame([], schema_of("order_details")).write.mode("ignore").parquet(self.waiting_path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.path)

    def keep_waiting(self, batch: DataFrame, orders: DataFrame) -> None:
        """Set aside the batch's lines whose order header has not arrived."""
        (batch.join(orders.select("order_id"), "order_id", "left_anti").select(*batch.columns)
         .write.mode("append").parquet(self.waiting_path))

    def waiting(self) -> DataFrame:
        """Lines set aside so far, those whose header came later included: absorbing them again adds nothing."""
        return self.spark.read.schema(schema_of("order_details")).parquet(self.waiting_path)

    def absorb(self, batch: DataFrame, orders: DataFrame) -> list[tuple[int, int]]:
        """Add the batch's unseen lines; return the (year, month) partitions it touches."""
        dated = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
        lines = (batch.dropDuplicates(["order_id", "product_id"]).join(dated, "order_id")
                 .select("order_id", "product_id", "order_date", "quantity",
                         net().cast("decimal(24,4)").alias("net"),
                         F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
                 .checkpoint())
        # Distinct months of one batch: bounded by the calendar, not by the data.
        touched = [(r[0], r[1]) for r in lines.select(*MONTH).distinct().collect()]
        if not touched:
            return []
        held = self.read().where(in_months(touched)).select("order_id", "product_id")
        fresh = lines.join(held, ["order_id", "product_id"], "left_anti").checkpoint()
        fresh.write.mode("append").partitionBy(*MONTH).parquet(self.path)
        return touched


def in_months(months: list[tuple[int, int]]):
    """Predicate on the month partition columns (pruned at planning time)."""
    return (F.col("order_year") * 100 + F.col("order_month")).isin([y * 100 + m for y, m in months])


def _refresh_stream(spark: SparkSession, landing: str, orders: DataFrame, store_path: str,
                    table_path: str, checkpoint: str, summarize: Callable[[DataFrame], DataFrame],
                    pattern: str | None, max_files_per_trigger: int | None) -> DataFrame:
    store = LineStore(spark, store_path)

    def arrived(batch: DataFrame, epoch_id: int) -> None:
        store.keep_waiting(batch, orders)
        refresh(batch)

    def refresh(batch: DataFrame) -> None:
        touched = store.absorb(batch, orders)
        if touched:
            rows = summarize(store.read().where(in_months(touched)))
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*MONTH).parquet(table_path))

    # The report exists from the start, without rows if no line ever matches an order.
    report = summarize(store.read())
    report.where("false").write.mode("ignore").partitionBy(*MONTH).parquet(table_path)
    stream = stream_table(spark, landing, "order_details", pattern, max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(arrived), checkpoint)
    refresh(store.waiting())
    return spark.read.schema(report.schema).parquet(table_path)


def _daily(lines: DataFrame) -> DataFrame:
    per_order = (lines.groupBy(*MONTH, "order_date", "order_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("net").alias("s")))
    return (per_order.groupBy(*MONTH, "order_date")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("n").alias("line_count"),
                 r2(F.sum("s")).alias("revenue")))


def _monthly(lines: DataFrame) -> DataFrame:
    return (lines.groupBy(*MONTH)
            .agg(r2(F.sum("net")).alias("monthly_revenue"), F.count(F.lit(1)).alias("line_count")))


def daily_revenue_table(spark: SparkSession, landing: str, orders: DataFrame, root: str,
                        pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<root>/daily`` current from the line files arriving in ``landing``."""
    return (_refresh_stream(spark, landing, orders, f"{root}/store", f"{root}/daily", f"{root}/checkpoint",
                            _daily, pattern, max_files_per_trigger)
            .select("order_date", F.col("order_count").cast("bigint"), F.col("line_count").cast("bigint"),
                    F.col("revenue").cast("decimal(38,2)")))


def monthly_revenue_table(spark: SparkSession, landing: str, orders: DataFrame, root: str,
                          pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<root>/monthly`` current from the line files arriving in ``landing``."""
    return (_refresh_stream(spark, landing, orders, f"{root}/store", f"{root}/monthly", f"{root}/checkpoint",
                            _monthly, pattern, max_files_per_trigger)
            .select(F.col("order_year").cast("int"), F.col("order_month").cast("int"),
                    F.col("monthly_revenue").cast("decimal(38,2)"), F.col("line_count").cast("bigint")))


def daily_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily orders, lines and net revenue, streamed from the order_details files of ``data_dir``."""
    orders = Tables(spark, data_dir).orders()
    return daily_revenue_table(spark, data_dir, orders, scratch_dir(spark, "daily-revenue"))


def refresh_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue and line counts, refreshed from the order_details files of ``data_dir``."""
    orders = Tables(spark, data_dir).orders()
    return monthly_revenue_table(spark, data_dir, orders, scratch_dir(spark, "monthly-revenue"))


DAILY_REVENUE_STREAM_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
o AS (SELECT DISTINCT * FROM order_headers)
SELECT o.order_date, count(DISTINCT l.order_id) AS order_count, count(*) AS line_count,
       CAST(round(sum(CAST(l.unit_price AS DECIMAL(12,2)) * l.quantity
                      * (1 - CAST(l.discount AS DECIMAL(4,2)))), 2) AS DECIMAL(38,2)) AS revenue
FROM l JOIN o ON o.order_id = l.order_id
WHERE o.order_date IS NOT NULL
GROUP BY o.order_date
"""

REFRESH_MONTHLY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
o AS (SELECT DISTINCT * FROM order_headers)
SELECT CAST(year(o.order_date) AS INTEGER) AS order_year, CAST(month(o.order_date) AS INTEGER) AS order_month,
       CAST(round(sum(CAST(l.unit_price AS DECIMAL(12,2)) * l.quantity
                      * (1 - CAST(l.discount AS DECIMAL(4,2)))), 2) AS DECIMAL(38,2)) AS monthly_revenue,
       count(*) AS line_count
FROM l JOIN o ON o.order_id = l.order_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
"""
