"""Building blocks for the reference SQL that tests compare the jobs with.

The reference SQL is written for DuckDB over the tables registered as views
under their own names. These helpers keep the money rules identical across the
statements: exact decimals at 2 places, rounding half away from zero, and
ratios rounded with integer arithmetic so no tie is decided by a float.
"""

from __future__ import annotations


def net_sql(p: str = "") -> str:
    """Exact net of a line: price and discount at 2 places, then multiplied."""
    return (f"(CAST({p}unit_price AS DECIMAL(12,2)) * {p}quantity"
            f" * (1 - CAST({p}discount AS DECIMAL(4,2))))")


def gross_sql(p: str = "") -> str:
    return f"(CAST({p}unit_price AS DECIMAL(12,2)) * {p}quantity)"


def r2_sql(x: str) -> str:
    return f"CAST(round({x}, 2) AS DECIMAL(38,2))"


def round_ratio_sql(num: str, den: str) -> str:
    """num / den rounded half away from zero to an integer (num, den integers)."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (f"((CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
            f" * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))")


def cents_ratio_sql(num_cents: str, den: str) -> str:
    """(num_cents / den) cents, rounded half away from zero, as DECIMAL(38,2)."""
    return f"CAST(CAST({round_ratio_sql(num_cents, den)} AS HUGEINT) * 0.01 AS DECIMAL(38,2))"


def pct_sql(part: str, whole: str) -> str:
    """r2(100 × part / whole) for integer counts."""
    return cents_ratio_sql(f"10000 * CAST({part} AS HUGEINT)", whole)


def mean2_sql(total_scale2: str, count: str) -> str:
    """r2(total / count) for a total with at most 2 decimal places."""
    return cents_ratio_sql(f"CAST({total_scale2} * 100 AS HUGEINT)", count)


def mean4_sql(total_scale4: str, count: str) -> str:
    """r2(total / count) for a total with at most 4 decimal places."""
    return cents_ratio_sql(f"CAST({total_scale4} * 10000 AS HUGEINT)", f"100 * CAST({count} AS HUGEINT)")


# Distinct order lines and distinct order headers with right-trimmed customer ids.
LINES_CTE = "l AS (SELECT DISTINCT * FROM order_details)"
ORDERS_CTE = ("o AS (SELECT order_id, rtrim(customer_id) AS customer_id, employee_id, order_date,"
              " required_date, shipped_date, ship_via, freight, ship_region"
              " FROM (SELECT DISTINCT * FROM order_headers))")
