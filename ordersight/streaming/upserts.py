"""Streaming upserts of arriving order lines and order headers.

Copies of a key always carry the same values, so an upsert reduces to keeping
the first arrival of every key. The stream de-duplicates on the key with
state kept in the state store (RocksDB, partitioned by key hash across
executors) and appends new keys to a Parquet table through the file sink.
The sink's commit log and the checkpoint make the result exactly-once: a
restart resumes after the last committed micro-batch, a file already read is
skipped by the source, and a re-delivered copy of rows under a new file name
is dropped by the key state. Late rows carry no watermark and are never
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.session import scratch_dir
from ordersight.sources.tables import schema_of, trim_trailing
from ordersight.streaming.sources import run_to_completion, stream_table


def _upsert(spark: SparkSession, stream: DataFrame, keys: list[str], table_path: str,
            checkpoint: str, name: str) -> DataFrame:
    writer = (stream.dropDuplicates(keys).writeStream.format("parquet")
              .option("path", table_path).outputMode("append"))
    run_to_completion(writer, checkpoint)
    return spark.read.schema(schema_of(name)).parquet(table_path)


def upsert_lines_stream(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                        pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the order-line files in ``landing`` into the lines table keyed by
    (order_id, product_id); returns the table."""
    stream = stream_table(spark, landing, "order_details", pattern, max_files_per_trigger)
    return _upsert(spark, stream, ["order_id", "product_id"], table_path, checkpoint, "order_details")


def upsert_headers_stream(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                          pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the order-header files in ``landing`` into the orders table keyed by
    order_id, customer ids without trailing blanks; returns the table."""
    stream = (stream_table(spark, landing, "order_headers", pattern, max_files_per_trigger)
              .withColumn("customer_id", trim_trailing(F.col("customer_id"))))
    return _upsert(spark, stream, ["order_id"], table_path, checkpoint, "order_headers")


def upsert_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order_details files of ``data_dir`` into a fresh lines table."""
    root = scratch_dir(spark, "upsert-lines")
    return upsert_lines_stream(spark, data_dir, f"{root}/table", f"{root}/checkpoint")


def upsert_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order_headers files of ``data_dir`` into a fresh orders table."""
    root = scratch_dir(spark, "upsert-headers")
    return upsert_headers_stream(spark, data_dir, f"{root}/table", f"{root}/checkpoint")


UPSERT_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_details"

UPSERT_ORDER_HEADERS_SQL = """
SELECT DISTINCT order_id, rtrim(customer_id) AS customer_id, employee_id, order_date, required_date,
       shipped_date, ship_via, freight, ship_name, ship_address, ship_city, ship_region, ship_postal_code,
       ship_country
FROM order_headers
"""
