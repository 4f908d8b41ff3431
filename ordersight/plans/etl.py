"""Loading jobs: typed, de-duplicated, checked tables, and the partitioned
sales-line table for downstream reports.

Both jobs replace their outputs on a rerun (overwrite), so running one twice
leaves the same files as running it once.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import disc2, net, price2
from ordersight.session import scratch_dir
from ordersight.sources.tables import (FOREIGN_KEYS, PRIMARY_KEYS, TABLE_NAMES, as_tables, schema_of,
                                       trim_trailing)

SUMMARY_SCHEMA = "table_name string, rows_read bigint, rows_copied bigint, rows_quarantined bigint, rows_kept bigint"
# Tables checked only for their key.
KEY_ONLY = {"crud_requests"}


def _reference_value(table: str, col: str):
    c = F.col(col)
    return trim_trailing(c) if (table, col) == ("order_headers", "customer_id") else c


def judge_table(t, name: str) -> DataFrame:
    """Distinct rows of one table with ``reason``: the first failed check, or null.

    Checks in order: null_key, duplicate_key (another distinct row holds the
    key), then unknown_<column> for each reference that names no row of the
    parent's input.

    Rows are partitioned by key once; copies, key counts and the join between
    them all use that partitioning.
    """
    keys = PRIMARY_KEYS[name]
    distinct = t.raw(name).repartition(*keys).distinct()
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    per_key = (distinct.where(has_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("_holders")))
    judged = distinct.join(per_key, keys, "left")
    reason = (F.when(~has_key, F.lit("null_key"))
              .when(F.col("_holders") > 1, F.lit("duplicate_key")))
    helpers = ["_holders"]
    if name not in KEY_ONLY:
        for child, col, parent, parent_col in FOREIGN_KEYS:
            if child != name:
                continue
            flag = f"_found_{col}"
            parents = (t.raw(parent).select(F.col(parent_col).alias(f"_ref_{col}"))
                       .where(F.col(f"_ref_{col}").isNotNull()).distinct()
                       .withColumn(flag, F.lit(True)))
            judged = (judged.withColumn(f"_ref_{col}", _reference_value(name, col))
                      .join(parents, f"_ref_{col}", "left"))
            reason = reason.when(F.col(f"_ref_{col}").isNotNull() & F.col(flag).isNull(),
                                 F.lit(f"unknown_{col}"))
            helpers += [f"_ref_{col}", flag]
    return judged.withColumn("reason", reason).drop(*helpers)


def _load_one(t, name: str, root: str) -> tuple:
    judged = judge_table(t, name).checkpoint()
    bad = judged.where(F.col("reason").isNotNull())
    kept = judged.where(F.col("reason").isNull()).drop("reason")
    if "customer_id" in kept.columns and dict(kept.dtypes)["customer_id"] == "string":
        kept = kept.withColumn("customer_id", trim_trailing(F.col("customer_id")))
    kept = kept.select([F.col(f.name).cast(f.dataType) for f in schema_of(name).fields])
    bad.write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
    kept.write.mode("overwrite").parquet(f"{root}/tables/{name}")
    distinct_rows, quarantined = judged.agg(
        F.count(F.lit(1)), F.count(F.col("reason"))).first()
    rows_read = t.raw(name).count()
    return (name, rows_read, rows_read - distinct_rows, quarantined, distinct_rows - quarantined)


def load_order_tables(source, data_dir=None, output_dir: str | None = None,
                      parallel_tables: int = 4) -> DataFrame:
    """Load every table with its declared schema, drop exact copies, quarantine rows
    that break key or reference rules, and write the kept rows as typed tables.

    Writes ``<output_dir>/tables/<name>`` and ``<output_dir>/quarantine/<name>``
    (the quarantined rows with their reason). Customer ids lose trailing blanks
    in the kept tables. Returns one row of counts per table.

    Each table's verdicts are computed once (checkpointed), then both outputs
    and the counts are taken from them. The tables are independent jobs, so up
    to ``parallel_tables`` of them are submitted at once and small tables do not
    leave the cluster idle while a large one runs.
    """
    t = as_tables(source, data_dir)
    spark = t.spark
    root = output_dir or scratch_dir(spark, "load")
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        summary = list(pool.map(lambda name: _load_one(t, name, root), TABLE_NAMES))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def sales_lines(t) -> DataFrame:
    """Denormalised sales lines: distinct lines joined to their distinct orders."""
    orders = t.orders().select("order_id", "order_date", "customer_id", "employee_id")
    return (t.lines().join(orders, "order_id")
            .select("order_id", "product_id", "order_date",
                    F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"),
                    "customer_id", "employee_id", F.col("quantity").cast("int").alias("quantity"),
                    price2("unit_price").alias("price"), disc2("discount").alias("discount"),
                    net().cast("decimal(20,4)").alias("net")))


LINE_COLUMNS = ["order_id", "product_id", "order_date", "order_year", "order_month", "customer_id",
                "employee_id", "quantity", "price", "discount", "net"]
LINE_SCHEMA = ("order_id bigint, product_id bigint, order_date date, customer_id string, employee_id bigint, "
               "quantity int, price decimal(12,2), discount decimal(4,2), net decimal(20,4), "
               "order_year int, order_month int")


def write_partitioned_lines(source, data_dir=None, output_path: str | None = None) -> DataFrame:
    """Write the sales lines partitioned into order_year=/order_month= folders.

    The rows are rebalanced on the month columns before the write: adaptive
    execution splits a month larger than the advisory partition size
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``) over several writer
    tasks and packs small months together. Files then keep about that size,
    however large one month grows, and no month is written as a file per
    upstream partition. A rerun replaces the whole table.
    """
    t = as_tables(source, data_dir)
    path = output_path or scratch_dir(t.spark, "sales-lines")
    lines = sales_lines(t).hint("rebalance", "order_year", "order_month")
    (lines.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("order_year", "order_month").parquet(path))
    return t.spark.read.schema(LINE_SCHEMA).parquet(path).select(*LINE_COLUMNS)


WRITE_PARTITIONED_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
o AS (SELECT DISTINCT * FROM order_headers)
SELECT l.order_id, l.product_id, o.order_date, CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(month(o.order_date) AS INTEGER) AS order_month, rtrim(o.customer_id) AS customer_id, o.employee_id,
       CAST(l.quantity AS INTEGER) AS quantity, CAST(l.unit_price AS DECIMAL(12,2)) AS price,
       CAST(l.discount AS DECIMAL(4,2)) AS discount,
       CAST(CAST(l.unit_price AS DECIMAL(12,2)) * l.quantity * (1 - CAST(l.discount AS DECIMAL(4,2)))
            AS DECIMAL(20,4)) AS net
FROM l JOIN o ON o.order_id = l.order_id
"""


def _load_summary_sql(name: str) -> str:
    keys = PRIMARY_KEYS[name]
    checks = [" OR ".join(f"{k} IS NULL" for k in keys), "_holders > 1"]
    if name not in KEY_ONLY:
        for child, col, parent, parent_col in FOREIGN_KEYS:
            if child == name:
                v = f"rtrim({col})" if (child, col) == ("order_headers", "customer_id") else col
                checks.append(f"{v} IS NOT NULL AND {v} NOT IN "
                              f"(SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL)")
    bad = " OR ".join(f"({c})" for c in checks)
    return f"""SELECT * FROM (
  WITH d AS (SELECT DISTINCT * FROM {name}),
  k AS (SELECT *, count(*) OVER (PARTITION BY {', '.join(keys)}) AS _holders FROM d)
  SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read,
         (SELECT count(*) FROM {name}) - (SELECT count(*) FROM d) AS rows_copied,
         count(*) FILTER (WHERE {bad}) AS rows_quarantined,
         count(*) FILTER (WHERE NOT ({bad})) AS rows_kept
  FROM k)"""


LOAD_ORDER_TABLES_SQL = "\nUNION ALL\n".join(_load_summary_sql(name) for name in TABLE_NAMES)
