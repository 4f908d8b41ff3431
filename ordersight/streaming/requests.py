"""Change requests read as a stream and applied to the registers in request order.

Requests can arrive hours or days late, and a late request changes the
outcome of every later request it interacts with. Each micro-batch therefore
appends its unseen requests to a request log (de-duplicated by request_id)
and derives both registers and the quarantine from the log with
:func:`~ordersight.operators.records.replay_requests`. The result is a pure
function of the set of distinct requests: a replayed micro-batch appends
nothing and writes the same tables, and arrival order or batching never
changes it.

Not the whole log is replayed each time. Every replay leaves a snapshot of the
registers as of ``SNAPSHOT_AGE`` before its last request, and the next one starts
from the newest snapshot that no request has been added before. A request that
is later than that only costs a longer replay, from an older snapshot.

Outputs under ``out_dir``: ``request_log``, ``orders_crud`` (written before
``customers_crud``, so no order is ever left without its customer) and
``rejected`` (request_id, op, reason). ``published_log_rows`` records the size
of the log the registers were last derived from: a micro-batch that brings
only copies of known requests skips the replay, while one that follows a run
stopped between appending and publishing still publishes. ``snapshots`` lists the
snapshots, which lie in folders of their own.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.operators.records import CUSTOMER_COLS, ORDER_COLS, replay_requests
from ordersight.session import scratch_dir
from ordersight.sources.tables import Tables, schema_of
from ordersight.streaming.sources import run_to_completion, stream_table


SNAPSHOT_AGE = dt.timedelta(days=7)
SNAPSHOTS = "path string, until timestamp_ntz, log_rows long, largest_customer_id long, largest_order_id long"
REJECTED = "request_id bigint, op string, reason string"


def _newest_snapshot(spark: SparkSession, log: DataFrame, out_dir: str):
    """The row of the newest snapshot that still holds: no request up to its time has come since. None without one."""
    # One row per replay that moved on.
    taken = spark.read.schema(SNAPSHOTS).parquet(f"{out_dir}/snapshots").orderBy(F.desc("until")).collect()
    if not taken:
        return None
    rows = log.agg(*[F.count(F.when(F.col("requested_at") <= F.lit(s.until), 1)) for s in taken]).first()
    return next((s for s, now in zip(taken, rows) if s.log_rows == now), None)


def _take_snapshot(spark: SparkSession, log: DataFrame, result, rejected: DataFrame | None, until: dt.datetime,
                   out_dir: str) -> None:
    state, path = result.as_of(until), f"{out_dir}/snapshot-{uuid.uuid4().hex[:12]}"
    state.customers.write.parquet(f"{path}/customers_crud")
    state.orders.write.parquet(f"{path}/orders_crud")
    (state.rejected if rejected is None else state.rejected.unionByName(rejected)).write.parquet(f"{path}/rejected")
    rows = log.where(F.col("requested_at") <= F.lit(until)).count()
    (spark.createDataFrame([(path, until, rows, *state.largest_ids)], SNAPSHOTS)
     .write.mode("append").parquet(f"{out_dir}/snapshots"))


def _publish(spark: SparkSession, registers: Tables, log_path: str, out_dir: str) -> None:
    log = spark.read.schema(schema_of("crud_requests")).parquet(log_path)
    start, earlier = _newest_snapshot(spark, log, out_dir), None
    if start is None:
        result = replay_requests(registers, requests=log)
        rejected = result.rejected
    else:
        earlier = spark.read.schema(REJECTED).parquet(f"{start.path}/rejected")
        state = registers.with_frames(**{name: spark.read.schema(schema_of(name)).parquet(f"{start.path}/{name}")
                                         for name in ("customers_crud", "orders_crud")})
        result = replay_requests(state, requests=log.where(F.col("requested_at") > F.lit(start.until)),
                                 largest_ids=(start.largest_customer_id, start.largest_order_id))
        rejected = result.rejected.unionByName(earlier)
    until = log.agg(F.max("requested_at")).first()[0]
    if until is not None and (start is None or until - SNAPSHOT_AGE > start.until):
        _take_snapshot(spark, log, result, earlier, until - SNAPSHOT_AGE, out_dir)
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    result.orders.select(*ORDER_COLS).write.mode("overwrite").parquet(f"{out_dir}/orders_crud")
    result.customers.select(*CUSTOMER_COLS).write.mode("overwrite").parquet(f"{out_dir}/customers_crud")


def apply_request_stream(spark: SparkSession, landing: str, registers: Tables, out_dir: str,
                         checkpoint: str, pattern: str | None = None,
                         max_files_per_trigger: int | None = None) -> None:
    """Apply the request files arriving in ``landing`` to the registers of ``registers``."""
    log_path = f"{out_dir}/request_log"
    marker_path = f"{out_dir}/published_log_rows"
    spark.createDataFrame([], schema_of("crud_requests")).write.mode("ignore").parquet(log_path)
    spark.createDataFrame([(-1,)], "log_rows long").write.mode("ignore").parquet(marker_path)
    spark.createDataFrame([], SNAPSHOTS).write.mode("ignore").parquet(f"{out_dir}/snapshots")

    def absorb(batch: DataFrame, epoch_id: int) -> None:
        log = spark.read.schema(schema_of("crud_requests")).parquet(log_path)
        fresh = batch.distinct().join(log.select("request_id"), "request_id", "left_anti").checkpoint()
        fresh.write.mode("append").parquet(log_path)
        log_rows = spark.read.schema(schema_of("crud_requests")).parquet(log_path).count()
        # Rows are only added, here as in the log, so a run that stops meanwhile leaves nothing half replaced.
        if log_rows == spark.read.schema("log_rows long").parquet(marker_path).agg(F.max("log_rows")).first()[0]:
            return
        _publish(spark, registers, log_path, out_dir)
        spark.createDataFrame([(log_rows,)], "log_rows long").write.mode("append").parquet(marker_path)

    stream = stream_table(spark, landing, "crud_requests", pattern, max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(absorb), checkpoint)


def _run(spark: SparkSession, data_dir: str) -> str:
    root = scratch_dir(spark, "request-stream")
    apply_request_stream(spark, data_dir, Tables(spark, data_dir), f"{root}/out", f"{root}/checkpoint")
    return f"{root}/out"


def crud_customers_after_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer register after the request files of ``data_dir`` are applied."""
    out = _run(spark, data_dir)
    return spark.read.schema(schema_of("customers_crud")).parquet(f"{out}/customers_crud")


def crud_orders_after_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order register after the request files of ``data_dir`` are applied."""
    out = _run(spark, data_dir)
    return spark.read.schema(schema_of("orders_crud")).parquet(f"{out}/orders_crud")


def crud_rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that fail when the request files of ``data_dir`` are applied."""
    out = _run(spark, data_dir)
    return spark.read.schema(REJECTED).parquet(f"{out}/rejected")
