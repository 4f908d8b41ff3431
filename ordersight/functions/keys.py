"""Distributed surrogate-key numbering.

``number_rows`` gives every row of a DataFrame its 1-based position in a total
order, plus an offset, without pulling rows into one partition: the rows are
range-partitioned on the ordering columns and sorted within partitions, the
result is checkpointed (so the partition boundaries are fixed), and each row's
position is its partition's cumulative offset plus its index within the
partition. Only one count per partition travels to the driver's plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.session import checkpoint_root

ROWS_PER_TASK = 100_000  # rows that one task numbers or sums, once all cores have work


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks share ``rows`` rows: one per core, and more as the rows grow.

    A job with many passes over small tables would otherwise spend its time on
    starting ``spark.sql.shuffle.partitions`` nearly empty tasks in each.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def number_rows(df: DataFrame, order_cols: list[str | Column], start_after: Column | int = 0,
                out_col: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = start_after + position of the row under ``order_cols``.

    ``order_cols`` must order the rows totally (end with a unique column).
    Names sort ascending with nulls first; pass sort Columns for other orders.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = [c if isinstance(c, Column) else F.col(c).asc_nulls_first() for c in order_cols]
    ranged = (df.repartitionByRange(n, *ordered)
              .sortWithinPartitions(*ordered)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    # Within a materialized partition, monotonically_increasing_id is
    # (partition index << 33) + position, which is the local index we need.
    local = ranged.withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    # One row per partition: a bounded side, safe to broadcast.
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(out_col, (start + F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_part", "_local", "_offset"))


def neighbour_value(df: DataFrame, order_cols: list[str | Column], value_col: str, out_col: str,
                    offset: int = 1, partition_cols: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the row ``offset`` places later in the
    total order ``order_cols`` (earlier for a negative offset), among rows with
    equal ``partition_cols``; null where there is none.

    This is ``lead``/``lag`` over a window, without the window's cost at scale:
    rows are numbered by :func:`number_rows`, which range-partitions on the
    full sort key (so one huge group spreads over many tasks), and each row
    meets its neighbour through an equi-join on the unique position.
    """
    numbered = number_rows(df, [*partition_cols, *order_cols], out_col="_pos", partitions=partitions)
    other = numbered.select((F.col("_pos") - offset).alias("_npos"), F.col(value_col).alias(out_col),
                            *[F.col(c).alias(f"_n_{c}") for c in partition_cols])
    cond = numbered["_pos"] == other["_npos"]
    for c in partition_cols:
        cond = cond & numbered[c].eqNullSafe(other[f"_n_{c}"])
    return (numbered.join(other, cond, "left")
            .drop("_pos", "_npos", *[f"_n_{c}" for c in partition_cols]))


def ntile(df: DataFrame, order_cols: list[str | Column], buckets: int, out_col: str) -> DataFrame:
    """Add ``out_col`` = ``ntile(buckets)`` over the total order ``order_cols``.

    Same tiles as the SQL window function (the first ``n % buckets`` tiles
    hold one row more), computed from the row's position under
    :func:`number_rows` and the row count, so no window gathers every row
    into one task.
    """
    n = df.count()
    q, r = divmod(n, buckets)
    big = r * (q + 1)
    numbered = number_rows(df, order_cols, out_col="_pos")
    first_tiles = F.expr(f"(_pos - 1) div {q + 1} + 1")
    tile = first_tiles if q == 0 else F.when(F.col("_pos") <= big, first_tiles).otherwise(
        F.expr(f"(_pos - 1 - {big}) div {q} + {r + 1}"))
    return numbered.withColumn(out_col, tile.cast("int")).drop("_pos")


def prefix_sum(df: DataFrame, key_cols: list[str], order_cols: list[str | Column], value_col: str,
               out_col: str, partitions: int | None = None,
               also: dict[str, list[str]] | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over the earlier rows with equal
    ``key_cols`` in the order ``order_cols`` (0 for the first row of a key).

    Rows are range-partitioned on keys and order together, so a key holding a
    third of all rows spreads over many tasks. Each task sums within its slice
    of a key, and a table with one row per (partition, key) carries each
    slice's offset: the total of the same key in earlier partitions. Rows that
    tie on ``order_cols`` are summed in an arbitrary order among themselves.

    ``also`` adds more sums from the same partitioning: each maps an output
    column to extra key columns, summed within ``key_cols`` plus those.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ([F.col(c).asc_nulls_first() for c in key_cols]
               + [c if isinstance(c, Column) else F.col(c).asc_nulls_first() for c in order_cols])
    result = (df.repartitionByRange(n, *ordered)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    for out, keys in [(out_col, list(key_cols))] + [(o, list(key_cols) + extra) for o, extra in (also or {}).items()]:
        result = _add_prefix(result, keys, ordered[len(key_cols):], value_col, out)
    return result.drop("_part")


def _add_prefix(ranged: DataFrame, keys: list[str], order: list[Column], value_col: str, out_col: str) -> DataFrame:
    within = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value_col).over(within), F.lit(0)))
    slices = ranged.groupBy("_part", *keys).agg(F.sum(value_col).alias("_slice"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slices.withColumn("_offset", F.coalesce(F.sum("_slice").over(earlier), F.lit(0)))
               .select(F.col("_part").alias("_opart"), *[F.col(c).alias(f"_o_{c}") for c in keys], "_offset"))
    cond = local["_part"] == offsets["_opart"]
    for c in keys:
        cond = cond & local[c].eqNullSafe(offsets[f"_o_{c}"])
    return (local.join(offsets, cond, "left")
            .withColumn(out_col, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0)))
            .drop("_local", "_opart", "_offset", *[f"_o_{c}" for c in keys]))
