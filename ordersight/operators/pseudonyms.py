"""Copies of the sales tables without personal data, for analysts and test systems."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.plans.writes import write_table
from ordersight.session import scratch_dir
from ordersight.sources.tables import as_tables, trim_trailing

# What happens to each table's columns. Ids and names get codes; the others are emptied.
CUSTOMER_IDS = ["customer_id"]
EMPLOYEE_IDS = ["employee_id", "reports_to"]
NAMES = ["company_name", "contact_name", "last_name", "first_name", "ship_name"]
EMPTIED = ["address", "postal_code", "phone", "fax", "homepage", "birth_date", "home_phone", "extension", "notes",
           "photo_path", "ship_address", "ship_postal_code"]


def code(kind: str, value: Column, key: str) -> Column:
    """A code for a value: the same for the same key, and not to be computed or checked without it. Null stays null.

    The key goes into an inner and an outer digest, so that codes can't be
    extended to those of longer values either. ``kind`` keeps equal ids of
    customers and employees apart.
    """
    inner = F.sha2(F.concat(F.lit(f"{key}:{kind}:"), value.cast("string")), 256)
    return F.substring(F.sha2(F.concat(F.lit(f"{key}:"), inner), 256), 1, 32)


def without_personal_data(table: DataFrame, key: str) -> DataFrame:
    """The distinct rows of a sales table with ids and names coded, and other personal data emptied."""
    coded = {c: code("customer", trim_trailing(F.col(c)), key) for c in CUSTOMER_IDS}
    coded |= {c: code("employee", F.col(c), key) for c in EMPLOYEE_IDS}
    coded |= {c: code("name", F.col(c), key) for c in NAMES}
    coded |= {c: F.lit(None).cast(dtype) for c, dtype in table.dtypes if c in EMPTIED}
    return table.distinct().withColumns({c: value for c, value in coded.items() if c in table.columns})


def pseudonymise_sales_tables(source, data_dir=None, output_dir: str | None = None, key: str | None = None) -> DataFrame:
    """Write copies of order headers, customers, employees and suppliers without personal data; return the orders.

    Joins and counts come out as on the originals. The same ``key`` gives the same
    codes in every run; without one, a random key is drawn and forgotten, and nobody
    can link the copies to later ones. The key is never written with the tables, but
    Spark's own plans and event logs may show it: keep those where the key may be.
    """
    t = as_tables(source, data_dir)
    root = output_dir or scratch_dir(t.spark, "pseudonyms")
    key = key or secrets.token_hex(32)
    copies = {name: write_table(without_personal_data(t.raw(name), key), f"{root}/{name}")
              for name in ("customers", "employees", "suppliers", "order_headers")}
    return copies["order_headers"].select("order_id", F.col("customer_id").alias("customer_code"),
                                          F.col("employee_id").alias("employee_code"), "order_date", "ship_country")
