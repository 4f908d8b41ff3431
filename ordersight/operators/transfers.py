"""Jobs between and within the registers: importing the sales tables, and merging duplicate customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.keys import number_rows
from ordersight.functions.measures import order_totals, r2
from ordersight.functions.sqltext import LINES_CTE, net_sql, r2_sql
from ordersight.operators.records import CUSTOMER_COLS, NAME_LIMIT, ORDER_COLS
from ordersight.plans.writes import write_table
from ordersight.session import scratch_dir
from ordersight.sources.tables import as_tables

LARGEST_AMOUNT = "99999999.99"  # what decimal(10,2) holds


def _largest(table: DataFrame, key: str) -> int:
    return table.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def import_sales_into_register(source, data_dir=None, output_dir: str | None = None,
                               imported_at: dt.datetime | None = None) -> DataFrame:
    """Bring the sales tables' customers and orders into the register, and return its orders afterwards.

    Customers and orders get new ids after the register's largest, in the order
    of their old ones. A customer whose company name exceeds the register's name
    column is refused, and so are its orders, orders of unknown customers, and
    totals that are negative or too large for the amount column. An order without a
    customer, date or lines comes in with nulls.

    Writes ``customers_crud`` and ``orders_crud`` (the whole registers), ``customer_ids`` (old
    and new ids), and ``refused_customers`` and ``refused_orders`` with a reason.
    ``imported_at`` is the new customers' creation time, now unless given.
    """
    t = as_tables(source, data_dir)
    root = output_dir or scratch_dir(t.spark, "sales-import")
    company = t.customers().select(F.col("customer_id").alias("old_id"), F.col("company_name").alias("name"))
    fits = F.length("name") <= NAME_LIMIT
    write_table(company.where(~fits).select(F.col("old_id").alias("customer_id"), F.lit("name_too_long").alias("reason")),
                f"{root}/refused_customers")
    numbered = write_table(number_rows(company.where(fits), ["old_id"], _largest(t.customers_crud(), "customer_id"),
                                       out_col="new_id"), f"{root}/customer_ids")
    created = (F.lit(imported_at) if imported_at else F.current_timestamp()).cast("timestamp_ntz")
    new_customers = numbered.select(F.col("new_id").alias("customer_id"), "name", F.lit(None).cast("string").alias("email"),
                                    created.alias("created_at"))

    orders = (t.orders().select("order_id", F.col("customer_id").alias("old_id"), "order_date")
              .join(order_totals(t.lines()).select("order_id", r2("net_sum").alias("total")), "order_id", "left")
              .join(numbered.select("old_id", "new_id"), "old_id", "left")
              .withColumn("reason", F.when(F.col("old_id").isNotNull() & F.col("new_id").isNull(), "unknown_or_refused_customer")
                          .when(F.col("total") < 0, "negative_amount")
                          .when(F.col("total") > F.lit(LARGEST_AMOUNT).cast("decimal(10,2)"), "amount_too_large")))
    judged = write_table(orders, f"{root}/judged_orders")
    write_table(judged.where("reason IS NOT NULL").select("order_id", F.col("old_id").alias("customer_id"), "reason"),
                f"{root}/refused_orders")
    accepted = number_rows(judged.where("reason IS NULL").withColumnRenamed("order_id", "old_order_id"), ["old_order_id"],
                           _largest(t.orders_crud(), "order_id"), out_col="order_id")
    new_orders = accepted.select("order_id", F.col("new_id").alias("customer_id"),
                                 F.col("order_date").cast("timestamp_ntz").alias("order_date"),
                                 F.col("total").cast("decimal(10,2)").alias("total_amount"))
    # Customers first, so that no order is ever without its customer.
    write_table(t.customers_crud().select(*CUSTOMER_COLS).unionByName(new_customers), f"{root}/customers_crud")
    return write_table(t.orders_crud().select(*ORDER_COLS).unionByName(new_orders), f"{root}/orders_crud")


IMPORT_SALES_INTO_REGISTER_SQL = f"""
WITH {LINES_CTE},
o AS (SELECT DISTINCT order_id, rtrim(customer_id) AS customer_id, order_date FROM order_headers),
c AS (SELECT customer_id, (SELECT coalesce(max(customer_id), 0) FROM customers_crud)
                          + row_number() OVER (ORDER BY customer_id) AS new_id
      FROM customers WHERE length(company_name) <= 100),
t AS (SELECT order_id, {r2_sql(f"sum({net_sql()})")} AS total FROM l GROUP BY order_id),
ok AS (SELECT o.order_id, c.new_id, o.order_date, t.total
       FROM o LEFT JOIN c ON c.customer_id = o.customer_id LEFT JOIN t ON t.order_id = o.order_id
       WHERE (o.customer_id IS NULL OR c.new_id IS NOT NULL) AND (t.total IS NULL OR t.total BETWEEN 0 AND {LARGEST_AMOUNT}))
SELECT order_id, customer_id, order_date, total_amount FROM orders_crud
UNION ALL
SELECT (SELECT coalesce(max(order_id), 0) FROM orders_crud) + row_number() OVER (ORDER BY order_id),
       new_id, CAST(order_date AS TIMESTAMP), CAST(total AS DECIMAL(10,2))
FROM ok
"""


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_id) of every customer to be merged into another with the same email address.

    Letter case and spaces around an address don't tell customers apart; the
    smallest id is kept. Missing and blank addresses match nobody.
    """
    address = customers.select("customer_id", F.lower(F.trim("email")).alias("address")).where("address != ''")
    kept = address.groupBy("address").agg(F.min("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("held")).where("held > 1")
    return address.join(kept, "address").where("customer_id != kept_id").select("customer_id", "kept_id")


def merge_duplicate_customers(source, data_dir=None, output_dir: str | None = None) -> DataFrame:
    """Merge register customers who share an email address, and report every customer kept.

    Writes ``merged_customers`` (who was merged into whom), ``orders_crud`` with the new
    customer ids, and ``customers_crud`` without the merged ones. Orders of nobody, or of a
    customer the register doesn't know, stay as they are.
    """
    t = as_tables(source, data_dir)
    root = output_dir or scratch_dir(t.spark, "merged-customers")
    merged = write_table(duplicate_customers(t.customers_crud()), f"{root}/merged_customers")
    orders = write_table(
        t.orders_crud().join(merged, "customer_id", "left")
        .withColumn("customer_id", F.coalesce("kept_id", "customer_id")).select(*ORDER_COLS), f"{root}/orders_crud")
    customers = write_table(t.customers_crud().join(merged, "customer_id", "left_anti").select(*CUSTOMER_COLS),
                            f"{root}/customers_crud")
    removed = merged.groupBy(F.col("kept_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("removed"))
    bought = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("bought"), F.sum("total_amount").alias("total")))
    return (customers.join(removed, "customer_id", "left").join(bought, "customer_id", "left")
            .select("customer_id", "name", "email", F.coalesce("removed", F.lit(0)).alias("removed_customers"),
                    F.coalesce("bought", F.lit(0)).alias("order_count"), F.col("total").cast("decimal(38,2)").alias("total_amount")))


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH c AS (SELECT *, CASE WHEN trim(email, ' ') = '' THEN NULL ELSE lower(trim(email, ' ')) END AS address FROM customers_crud),
m AS (SELECT customer_id, name, email,
             CASE WHEN address IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY address) END AS kept FROM c),
r AS (SELECT kept, count(*) - 1 AS removed FROM m GROUP BY kept),
b AS (SELECT m.kept, count(*) AS n, sum(o.total_amount) AS total FROM orders_crud o JOIN m USING (customer_id) GROUP BY m.kept)
SELECT m.customer_id, m.name, m.email, r.removed AS removed_customers, coalesce(b.n, 0) AS order_count,
       CAST(b.total AS DECIMAL(38,2)) AS total_amount
FROM m JOIN r ON r.kept = m.customer_id LEFT JOIN b ON b.kept = m.customer_id
WHERE m.customer_id = m.kept
"""
