"""Streaming counts of change requests per operation and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.measures import hour_of
from ordersight.session import scratch_dir
from ordersight.streaming.sources import run_to_completion, stream_table

RESULT_SCHEMA = "window_start timestamp_ntz, op string, on_time bigint, late bigint"


def hourly_request_counts(requests: DataFrame, lateness: str = "INTERVAL 1 HOUR") -> DataFrame:
    """Distinct requests per (hour of requested_at, op), split into on-time and late.

    A request is late when it was received more than ``lateness`` after it
    was requested. Works on a stream (stateful de-duplication and aggregation)
    or on a batch DataFrame.
    """
    late = F.col("received_at") > F.col("requested_at") + F.expr(lateness)
    return (requests.dropDuplicates(["request_id"])
            .withColumn("window_start", hour_of("requested_at"))
            .groupBy("window_start", "op")
            .agg(F.count(F.when(~late, 1)).alias("on_time"), F.count(F.when(late, 1)).alias("late")))


def request_counts_stream(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                          pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the hourly request counts from the request files arriving in ``landing``.

    Late requests have no watermark: they update their (old) hour. The
    aggregation state lives in the checkpoint; every micro-batch rewrites the
    complete result table, so a replayed batch writes the same table again.
    """
    counts = hourly_request_counts(stream_table(spark, landing, "crud_requests", pattern,
                                                max_files_per_trigger))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    run_to_completion(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.schema(RESULT_SCHEMA).parquet(table_path)


def request_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crud_requests files of ``data_dir`` into fresh hourly counts."""
    root = scratch_dir(spark, "request-counts")
    return request_counts_stream(spark, data_dir, f"{root}/table", f"{root}/checkpoint")


REQUEST_COUNTS_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT * FROM crud_requests)
SELECT CAST(date_trunc('hour', requested_at) AS TIMESTAMP) AS window_start, op,
       count(*) FILTER (WHERE NOT (received_at > requested_at + INTERVAL 1 HOUR)) AS on_time,
       count(*) FILTER (WHERE received_at > requested_at + INTERVAL 1 HOUR) AS late
FROM r GROUP BY 1, 2
"""
