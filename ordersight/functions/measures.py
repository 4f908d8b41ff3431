"""Money and counting measures shared by the reports.

Money in the order tables is stored as 32-bit floats holding whole cents, and
discounts as 32-bit floats holding whole hundredths. Every measure first takes
the stored value to an exact decimal at 2 places, so sums and rounding are exact
and do not depend on float summation order.

* ``price2`` / ``disc2``: stored price / discount at 2 decimal places
* ``net``:   price × quantity × (1 − discount), exact, decimal(24,4)
* ``gross``: price × quantity, exact
* ``r2``:    round half away from zero to 2 places (after aggregating)
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price2(c="unit_price") -> Column:
    """A stored float price as an exact decimal(12,2)."""
    return _col(c).cast("decimal(12,2)")


def disc2(c="discount") -> Column:
    """A stored float discount fraction as an exact decimal(4,2)."""
    return _col(c).cast("decimal(4,2)")


def net(price="unit_price", quantity="quantity", discount="discount") -> Column:
    """Exact net amount of a line: price × quantity × (1 − discount)."""
    return price2(price) * _col(quantity) * (F.lit(Decimal("1.00")) - disc2(discount))


def gross(price="unit_price", quantity="quantity") -> Column:
    """Exact gross amount of a line: price × quantity."""
    return price2(price) * _col(quantity)


def r2(c) -> Column:
    """Round half away from zero to 2 places, typed decimal(38,2)."""
    return F.round(_col(c), 2).cast("decimal(38,2)")


def exact_ratio_r2(numerator, denominator, scale_by_100: bool = False) -> Column:
    """r2(numerator / denominator), or r2(100 × numerator / denominator).

    The numerator is held at 4 decimal places and the denominator as an
    integer-valued decimal, which gives the quotient 12 decimal places before
    rounding to cents. A rounding tie can only be misjudged when the
    denominator exceeds 1e10.
    """
    num = _col(numerator).cast("decimal(30,4)")
    if scale_by_100:
        num = (num * F.lit(Decimal("100"))).cast("decimal(30,4)")
    den = _col(denominator).cast("decimal(20,0)")
    return r2(num / den)


def pct_r2(part, whole) -> Column:
    """r2(100 × part / whole), exact."""
    return exact_ratio_r2(part, whole, scale_by_100=True)


def mean_r2(total, count) -> Column:
    """r2 of an exact mean given the exact sum and the count."""
    return exact_ratio_r2(total, count)


def full_name(first="first_name", last="last_name") -> Column:
    """first_name, one space, last_name, as stored (null if either is null)."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def band(value, low, high, below: str, middle: str, above: str) -> Column:
    """below when value < low, above when value > high, otherwise middle.

    Both bounds, and a null value, fall in the middle band.
    """
    v = _col(value)
    return (F.when(v < F.lit(low), F.lit(below))
            .when(v > F.lit(high), F.lit(above))
            .otherwise(F.lit(middle)))


def order_totals(lines: DataFrame) -> DataFrame:
    """Exact net sum and line count per order_id (unrounded).

    ``lines`` from :meth:`Tables.lines` is already partitioned by order_id, so
    this aggregate adds no shuffle.
    """
    return (lines.groupBy("order_id")
            .agg(F.sum(net()).alias("net_sum"), F.count(F.lit(1)).alias("line_count")))


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when later is earlier)."""
    return F.datediff(_col(later), _col(earlier))


def year_bounds(year_col: Column):
    """First day of a year and first day of the next, for range filters."""
    return F.make_date(year_col, F.lit(1), F.lit(1)), F.make_date(year_col + 1, F.lit(1), F.lit(1))


def hour_of(column: str) -> Column:
    """The hour that a zone-free timestamp falls in; the session's time zone plays no part."""
    return F.expr(f"{column} - make_dt_interval(0, 0, minute({column}), extract(SECOND FROM {column}))")
