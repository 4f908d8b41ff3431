"""Customer segments and cohorts, and stock that needs reordering.

* ``customer_rfm_segments``: recency, frequency and monetary value per known
  customer as of a date, each scored in quintiles (5 is best), and a segment
  named from the recency and frequency scores.
* ``customer_retention_cohorts``: customers grouped by the month of their
  first order, with how many of them order again in each later month.
* ``reorder_alerts``: products whose stock and units on order together are
  below their reorder level, with recent demand.

Fact rows are aggregated per customer, per customer-month or per product
before any join, so a customer or product holding a third of all orders adds
one row to the joins, not a third of the table. Quintiles come from a
distributed numbering (:func:`~ordersight.functions.keys.ntile`), not from a
window over all customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.keys import ntile
from ordersight.functions.measures import days_between, mean_r2, order_totals, pct_r2, r2
from ordersight.functions.sqltext import LINES_CTE, ORDERS_CTE, cents_ratio_sql, net_sql, pct_sql, r2_sql
from ordersight.sources.tables import as_tables

QUINTILES = 5

# Segment names, tested in this order on the recency (r) and frequency (f)
# quintile scores: champion r >= 4 and f >= 4; loyal f >= 4; recent r >= 4;
# lapsing r <= 2 and f <= 2; steady otherwise.
SEGMENTS = ("champion", "loyal", "recent", "lapsing", "steady")


def _segment(r: str = "r_score", f: str = "f_score") -> F.Column:
    champion, loyal, recent, lapsing, steady = (F.lit(s) for s in SEGMENTS)
    rc, fc = F.col(r), F.col(f)
    return (F.when((rc >= 4) & (fc >= 4), champion).when(fc >= 4, loyal).when(rc >= 4, recent)
            .when((rc <= 2) & (fc <= 2), lapsing).otherwise(steady))


def customer_rfm_segments(source, data_dir=None, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per known customer with a dated order on or before ``as_of``:
    recency_days (days from the last such order to ``as_of``), frequency (such
    orders), monetary (their rounded net value, 0 without lines), quintile
    scores (most recent, most frequent and highest spending score 5; ties go
    by customer id) and the segment."""
    t = as_tables(source, data_dir)
    totals = order_totals(t.lines()).select("order_id", "net_sum")
    dated = (t.orders(where=F.col("order_date").isNotNull() & (F.col("order_date") <= F.lit(as_of))
                               & F.col("customer_id").isNotNull())
             .select("order_id", "customer_id", "order_date"))
    per_customer = (dated.join(totals, "order_id", "left").groupBy("customer_id")
                    .agg(F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("frequency"),
                         F.sum("net_sum").alias("net_sum")))
    base = (per_customer.join(t.customers().select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", days_between(F.lit(as_of), "last_order").cast("int").alias("recency_days"),
                    F.col("frequency").cast("bigint"), r2(F.coalesce("net_sum", F.lit(0))).alias("monetary"))
            .checkpoint())
    scored = ntile(base, [F.col("recency_days").desc(), F.col("customer_id").asc()], QUINTILES, "r_score")
    scored = ntile(scored, ["frequency", "customer_id"], QUINTILES, "f_score")
    scored = ntile(scored, ["monetary", "customer_id"], QUINTILES, "m_score")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score",
                         "m_score", _segment().alias("segment"))


CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
tot AS (SELECT order_id, sum({net_sql()}) AS s FROM l GROUP BY order_id),
per AS (SELECT o.customer_id, max(o.order_date) AS last_order, count(*) AS frequency, sum(tot.s) AS s
        FROM o LEFT JOIN tot ON tot.order_id = o.order_id
        WHERE o.order_date IS NOT NULL AND o.order_date <= DATE '2024-12-31' AND o.customer_id IS NOT NULL
        GROUP BY o.customer_id),
b AS (SELECT customer_id, CAST(date_diff('day', last_order, DATE '2024-12-31') AS INTEGER) AS recency_days,
             frequency, {r2_sql("coalesce(s, 0)")} AS monetary
      FROM per WHERE customer_id IN (SELECT customer_id FROM customers)),
sc AS (SELECT *, CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
              CAST(ntile(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
              CAST(ntile(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
       FROM b)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'champion' WHEN f_score >= 4 THEN 'loyal'
            WHEN r_score >= 4 THEN 'recent' WHEN r_score <= 2 AND f_score <= 2 THEN 'lapsing'
            ELSE 'steady' END AS segment
FROM sc
"""


def customer_retention_cohorts(source, data_dir=None) -> DataFrame:
    """Per cohort (the calendar month of a customer's first dated order) and
    months since it: the cohort's size, the number of its customers ordering in
    that month, and their percentage of the cohort. Every non-null customer id
    of the orders counts, known to the customer table or not; months in which
    no cohort member orders have no row."""
    t = as_tables(source, data_dir)
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    active = (t.orders().where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
              .select("customer_id", month.alias("m")).distinct())
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(first, "customer_id")
              .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort")
            .select(F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
                    (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int"), F.col("cohort_size").cast("bigint"),
                    F.col("active_customers").cast("bigint"),
                    pct_r2("active_customers", F.col("cohort_size")).alias("retention_pct")))


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH {ORDERS_CTE},
a AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m
      FROM o WHERE order_date IS NOT NULL AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS n FROM f GROUP BY cohort)
SELECT CAST(f.cohort // 12 AS INTEGER) AS cohort_year, CAST(f.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.m - f.cohort AS INTEGER) AS months_since, s.n AS cohort_size, count(*) AS active_customers,
       {pct_sql("count(*)", "s.n")} AS retention_pct
FROM a JOIN f USING (customer_id) JOIN s USING (cohort)
GROUP BY f.cohort, a.m - f.cohort, s.n
"""


def reorder_alerts(source, data_dir=None, window_months: int = 3) -> DataFrame:
    """Products still sold (discontinued = 0) whose units in stock plus units on
    order (null counts as 0) are below the reorder level, with the shortfall
    and the mean monthly units sold over the last ``window_months`` calendar
    months of the data (the month of the latest order date and those before
    it). A product with unknown stock or reorder level is not listed."""
    t = as_tables(source, data_dir)
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    last = t.orders().agg(F.max(month)).first()[0]
    if last is None:
        recent = t.orders().where(F.lit(False)).select("order_id")
    else:
        # A plain date bound, so the filter reaches the Parquet scan.
        first = last - window_months + 1
        recent = (t.orders(where=F.col("order_date") >= F.lit(dt.date(first // 12, first % 12 + 1, 1)))
                  .select("order_id"))
    units = (t.lines().select("order_id", "product_id", "quantity").join(recent, "order_id")
             .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    on_order = F.coalesce(F.col("units_on_order"), F.lit(0))
    low = t.products().where((F.col("discontinued") == 0)
                             & (F.col("units_in_stock") + on_order < F.col("reorder_level")))
    return (low.join(units, "product_id", "left")
            .select("product_id", "product_name", F.col("units_in_stock").cast("int"),
                    F.col("units_on_order").cast("int"), F.col("reorder_level").cast("int"),
                    (F.col("reorder_level") - F.col("units_in_stock") - on_order).cast("int").alias("shortfall"),
                    mean_r2(F.coalesce(F.col("units"), F.lit(0)), F.lit(window_months))
                    .alias("recent_monthly_units")))


REORDER_ALERTS_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
lm AS (SELECT max(year(order_date) * 12 + month(order_date) - 1) AS last_m FROM o),
r AS (SELECT o.order_id FROM o, lm
      WHERE o.order_date IS NOT NULL AND year(o.order_date) * 12 + month(o.order_date) - 1 > lm.last_m - 3),
u AS (SELECT l.product_id, sum(l.quantity) AS units FROM l JOIN r ON r.order_id = l.order_id
      GROUP BY l.product_id)
SELECT p.product_id, p.product_name, CAST(p.units_in_stock AS INTEGER) AS units_in_stock,
       CAST(p.units_on_order AS INTEGER) AS units_on_order, CAST(p.reorder_level AS INTEGER) AS reorder_level,
       CAST(p.reorder_level - p.units_in_stock - coalesce(p.units_on_order, 0) AS INTEGER) AS shortfall,
       {cents_ratio_sql("100 * coalesce(u.units, 0)", "3")} AS recent_monthly_units
FROM products p LEFT JOIN u ON u.product_id = p.product_id
WHERE p.discontinued = 0 AND p.units_in_stock + coalesce(p.units_on_order, 0) < p.reorder_level
"""
