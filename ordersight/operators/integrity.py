"""Integrity checks: keys, references, required values, value rules, lengths.

Parquet tables enforce no constraints, so each rule is a query that returns
its violations. The generic checks (``key_summary``, ``orphans`` ...) return violating rows or keys for any DataFrame; the table
reports summarize them for the whole data set, one row per rule.

Every check is an aggregate that Spark can combine map-side, or an anti join
against the distinct parent keys, so a key held by a third of all rows costs
no more than any other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.sources.tables import FOREIGN_KEYS, PRIMARY_KEYS, TABLE_NAMES, as_tables, trim_trailing

# Columns declared NOT NULL (besides primary keys), per table.
REQUIRED = {
    "order_details": ["unit_price", "quantity", "discount"],
    "products": ["product_name", "discontinued"],
    "customers": ["company_name"],
    "employees": ["last_name", "first_name"],
    "suppliers": ["company_name"],
    "categories": ["category_name"],
    "shippers": ["company_name"],
    "customers_crud": ["name"],
}

# Declared maximum text lengths (characters), per table and column.
_PARTY = {"company_name": 40, "contact_name": 30, "contact_title": 30, "address": 60, "city": 15,
          "region": 15, "postal_code": 10, "country": 15, "phone": 24, "fax": 24}
LENGTH_LIMITS = {
    "customers": dict(_PARTY),
    "suppliers": dict(_PARTY),
    "order_headers": {"ship_name": 40, "ship_address": 60, "ship_city": 15, "ship_region": 15,
                      "ship_postal_code": 10, "ship_country": 15},
    "products": {"product_name": 40, "quantity_per_unit": 20},
    "employees": {"last_name": 20, "first_name": 10, "title": 30, "title_of_courtesy": 25,
                  "address": 60, "city": 15, "region": 15, "postal_code": 10, "country": 15,
                  "home_phone": 24, "extension": 4, "photo_path": 255},
    "categories": {"category_name": 15},
    "shippers": {"company_name": 40, "phone": 24},
    "customers_crud": {"name": 100, "email": 100},
}

# Declared ranges of numbers: type -> (least, greatest), both allowed.
NUMBER_RANGES = {"smallint": ("-32768", "32767"), "integer": ("-2147483648", "2147483647"),
                 "numeric(10,2)": ("-99999999.99", "99999999.99")}
# Declared number types, per table and column.
NUMBER_TYPES = {
    "order_headers": {"order_id": "smallint", "employee_id": "smallint", "ship_via": "smallint"},
    "order_details": {"order_id": "smallint", "product_id": "smallint", "quantity": "smallint"},
    "products": {"product_id": "smallint", "supplier_id": "smallint", "category_id": "smallint",
                 "units_in_stock": "smallint", "units_on_order": "smallint", "reorder_level": "smallint",
                 "discontinued": "integer"},
    "employees": {"employee_id": "smallint", "reports_to": "smallint"},
    "suppliers": {"supplier_id": "smallint"},
    "categories": {"category_id": "smallint"},
    "shippers": {"shipper_id": "smallint"},
    "customers_crud": {"customer_id": "integer"},
    "orders_crud": {"order_id": "integer", "customer_id": "integer", "total_amount": "numeric(10,2)"},
}


def _conditions() -> dict[str, tuple[str, Column]]:
    """Value rules: name -> (table, condition that must not be false)."""
    return {
        "amount_not_negative": ("orders_crud", F.col("total_amount") >= 0),
        "shipped_after_ordered": ("order_headers", F.col("shipped_date") >= F.col("order_date")),
        "discount_fraction": ("order_details", F.col("discount").between(0, 1)),
        "quantity_positive": ("order_details", F.col("quantity") > 0),
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_value(table: str, col: str) -> Column:
    """A reference column as compared: order_headers.customer_id loses trailing blanks."""
    c = F.col(col)
    return trim_trailing(c) if (table, col) == ("order_headers", "customer_id") else c


# ---------------------------------------------------------------- generic checks


def key_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per non-null key: row count and whether its rows are all identical."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return (df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 (~F.min(row).eqNullSafe(F.max(row))).alias("conflicting")))


def orphans(child: DataFrame, col: Column | str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row."""
    value = F.col(col) if isinstance(col, str) else col
    keys = parent.select(F.col(parent_col).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    return (child.withColumn("_ref", value).where(F.col("_ref").isNotNull())
            .join(keys, "_ref", "left_anti"))


def repeated_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null values held by more than one row (any number of nulls is allowed)."""
    return (df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def failing_condition(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which the condition is false; an unknown (null) result passes."""
    return df.where(~F.coalesce(condition, F.lit(True)))

# ---------------------------------------------------------------- table reports


def check_primary_keys(source, data_dir=None) -> DataFrame:
    """Null, repeated and conflicting primary keys of every table, one row per table.

    Keys are counted without the other columns. Only rows whose key is repeated
    are then compared as a whole, to tell copies from conflicts.
    """
    t = as_tables(source, data_dir)
    frames = []
    for name in TABLE_NAMES:
        raw, cols = t.raw(name), PRIMARY_KEYS[name]
        no_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        per_key = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).withColumn("nk", no_key)
        repeated = per_key.where("NOT nk AND n > 1")
        frames.append(per_key.agg(
            F.sum(F.when(F.col("nk"), F.col("n"))).alias("null_key_rows"),
            F.count(F.when(~F.col("nk") & (F.col("n") > 1), 1)).alias("repeated_keys"),
            F.sum(F.when(~F.col("nk") & (F.col("n") > 1), F.col("n") - 1)).alias("surplus_rows"),
            F.lit(0).cast("bigint").alias("conflicting_keys")).withColumn("table_name", F.lit(name)))
        conflicts = key_summary(raw.join(repeated, cols, "left_semi"), cols).where("conflicting")
        nothing = F.lit(0).cast("bigint")
        frames.append(conflicts.agg(nothing.alias("null_key_rows"), nothing.alias("repeated_keys"), nothing.alias("surplus_rows"),
                                    F.count(F.lit(1)).alias("conflicting_keys")).withColumn("table_name", F.lit(name)))
    counts = ["null_key_rows", "repeated_keys", "surplus_rows", "conflicting_keys"]
    return (_union(frames).groupBy("table_name")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name,
       CAST(coalesce(sum(n) FILTER (WHERE nk), 0) AS BIGINT) AS null_key_rows,
       count(*) FILTER (WHERE NOT nk AND n > 1) AS repeated_keys,
       CAST(coalesce(sum(n - 1) FILTER (WHERE NOT nk AND n > 1), 0) AS BIGINT) AS surplus_rows,
       count(*) FILTER (WHERE NOT nk AND n > 1 AND d > 1) AS conflicting_keys
FROM (SELECT ({' OR '.join(f'{c} IS NULL' for c in cols)}) AS nk, count(*) AS n, count(DISTINCT t) AS d
      FROM {name} t GROUP BY {', '.join(cols)})
""" for name, cols in PRIMARY_KEYS.items())


def check_foreign_keys(source, data_dir=None) -> DataFrame:
    """Orphan rows and orphan values per declared reference."""
    t = as_tables(source, data_dir)
    frames = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        bad = orphans(t.raw(child), _key_value(child, col), t.raw(parent), parent_col)
        frames.append(bad.agg(F.count(F.lit(1)).alias("orphan_rows"),
                              F.count_distinct("_ref").alias("orphan_values"))
                      .select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                              "orphan_rows", "orphan_values"))
    return _union(frames)


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{col}' AS child_column, count(*) AS orphan_rows,
       count(DISTINCT v) AS orphan_values
FROM (SELECT {'rtrim(' + col + ')' if (child, col) == ('order_headers', 'customer_id') else col} AS v
      FROM {child}) c
WHERE v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_col} = c.v)
""" for child, col, parent, parent_col in FOREIGN_KEYS)


def check_not_null(source, data_dir=None) -> DataFrame:
    """Missing values in columns declared NOT NULL, one row per column (zeros included)."""
    t = as_tables(source, data_dir)
    frames = []
    for table, cols in REQUIRED.items():
        counts = t.raw(table).agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(counts.selectExpr(
            f"'{table}' AS table_name", f"stack({len(cols)}, {stack}) AS (column_name, null_rows)"))
    return _union(frames)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows"
    f" FROM {table}"
    for table, cols in REQUIRED.items() for c in cols)


def check_unique(source, data_dir=None) -> DataFrame:
    """Email addresses held by more than one register customer (exact text)."""
    t = as_tables(source, data_dir)
    return repeated_values(t.customers_crud(), ["email"])


CHECK_UNIQUE_SQL = """
SELECT email, count(*) AS row_count FROM customers_crud
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""


def check_conditions(source, data_dir=None) -> DataFrame:
    """Rows breaking each value rule, one row per rule (zeros included)."""
    t = as_tables(source, data_dir)
    frames = [failing_condition(t.raw(table), cond).agg(F.count(F.lit(1)).alias("failing_rows"))
              .select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), "failing_rows")
              for rule, (table, cond) in _conditions().items()]
    return _union(frames)


CHECK_CONDITIONS_SQL = """
SELECT 'amount_not_negative' AS rule, 'orders_crud' AS table_name,
       count(*) FILTER (WHERE NOT coalesce(total_amount >= 0, true)) AS failing_rows FROM orders_crud
UNION ALL
SELECT 'shipped_after_ordered', 'order_headers',
       count(*) FILTER (WHERE NOT coalesce(shipped_date >= order_date, true)) FROM order_headers
UNION ALL
SELECT 'discount_fraction', 'order_details',
       count(*) FILTER (WHERE NOT coalesce(discount BETWEEN 0 AND 1, true)) FROM order_details
UNION ALL
SELECT 'quantity_positive', 'order_details',
       count(*) FILTER (WHERE NOT coalesce(quantity > 0, true)) FROM order_details
"""


def check_domains(source, data_dir=None) -> DataFrame:
    """Text values longer than their declared length, one row per column (zeros included)."""
    t = as_tables(source, data_dir)
    frames = []
    for table, limits in LENGTH_LIMITS.items():
        counts = t.raw(table).agg(*[F.count(F.when(F.length(c) > n, 1)).alias(c)
                                    for c, n in limits.items()])
        stack = ", ".join(f"'{c}', {n}, `{c}`" for c, n in limits.items())
        frames.append(counts.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(limits)}, {stack}) AS (column_name, max_length, too_long_rows)"))
    return _union(frames)


CHECK_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, {n} AS max_length,"
    f" count(*) FILTER (WHERE length({c}) > {n}) AS too_long_rows FROM {table}"
    for table, limits in LENGTH_LIMITS.items() for c, n in limits.items())


def out_of_range(value: Column, declared_type: str) -> Column:
    """Whether a number doesn't fit its declared type, as a database would judge after rounding; false for nulls."""
    low, high = (F.lit(bound).cast("decimal(38,2)") for bound in NUMBER_RANGES[declared_type])
    exact = F.round(value.cast("decimal(38,6)"), 2 if declared_type.startswith("numeric") else 0)
    return F.coalesce((exact < low) | (exact > high), F.lit(False))


def check_numeric_domains(source, data_dir=None) -> DataFrame:
    """Numbers beyond the range of their declared column type, one row per column (zeros included).

    The tables here hold wider types than the order database they may go back to.
    """
    t = as_tables(source, data_dir)
    frames = []
    for table, types in NUMBER_TYPES.items():
        counts = t.raw(table).agg(*[F.count(F.when(out_of_range(F.col(c), kind), 1)).alias(c) for c, kind in types.items()])
        stack = ", ".join(f"'{c}', '{kind}', `{c}`" for c, kind in types.items())
        frames.append(counts.selectExpr(
            f"'{table}' AS table_name", f"stack({len(types)}, {stack}) AS (column_name, declared_type, out_of_range_rows)"))
    return _union(frames)


CHECK_NUMERIC_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{kind}' AS declared_type,"
    f" count(*) FILTER (WHERE round({c}, 2) NOT BETWEEN {' AND '.join(NUMBER_RANGES[kind])}) AS out_of_range_rows FROM {table}"
    for table, types in NUMBER_TYPES.items() for c, kind in types.items())
