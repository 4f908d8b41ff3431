"""Sales reports: rankings, shares, averages, running totals and date windows.

Every report takes a :class:`Tables` bundle (or a session and a data folder)
and returns a lazy DataFrame. Plans follow three rules:

* aggregate the fact rows to the smallest key first (order, product, customer,
  employee) and only then join names, so joins see aggregated rows;
* joins to dimension tables carry no broadcast hint: adaptive execution
  broadcasts a side only after measuring it small, and splits skewed keys
  otherwise;
* single values (a maximum date, a grand total, a mean) enter as scalar
  subqueries, never as a collected Python value or a cross join.

Next to each report is its reference SQL (DuckDB dialect), used by the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.functions.measures import (band, days_between, full_name, gross, mean_r2, net,
                                           order_totals, pct_r2, price2, r2, year_bounds)
from ordersight.functions.sqltext import (LINES_CTE, ORDERS_CTE, cents_ratio_sql, gross_sql,
                                          mean2_sql, net_sql, pct_sql, r2_sql)
from ordersight.functions.keys import neighbour_value
from ordersight.sources.tables import as_tables, trim_trailing


def _orders_per_customer(t) -> DataFrame:
    """Order count per (trimmed) customer_id, joined to known customers."""
    counts = (t.orders().where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    return counts.join(t.customers().select("customer_id", "company_name"), "customer_id")


def _orders_per_employee(t) -> DataFrame:
    """Order count per known employee_id, with the employee's full name."""
    counts = (t.orders().where(F.col("employee_id").isNotNull())
              .groupBy("employee_id").agg(F.count(F.lit(1)).alias("n")))
    emps = t.employees().select("employee_id", full_name().alias("full_name"))
    return counts.join(emps, "employee_id")


def _order_count(t):
    """Number of distinct order ids, as a scalar subquery column."""
    return t.orders().agg(F.count_distinct("order_id")).scalar()


# ---------------------------------------------------------------- top products


def top_products_by_quantity(source, data_dir=None, n: int = 5) -> DataFrame:
    """The n product names with the most units sold.

    Units are summed per product_id first, then per product name, so namesake
    products merge. Ties go to the smaller name in code-point order.
    """
    t = as_tables(source, data_dir)
    per_product = t.lines().groupBy("product_id").agg(F.sum("quantity").alias("q"))
    per_name = (per_product.join(t.products().select("product_id", "product_name"), "product_id")
                .groupBy("product_name").agg(F.sum("q").cast("bigint").alias("total_quantity")))
    return per_name.orderBy(F.desc("total_quantity"), F.asc("product_name")).limit(n)


TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
WITH {LINES_CTE}
SELECT p.product_name, CAST(sum(l.quantity) AS BIGINT) AS total_quantity
FROM l JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_name
ORDER BY total_quantity DESC, p.product_name
LIMIT 5
"""


def top_orders_by_revenue(source, data_dir=None, n: int = 1) -> DataFrame:
    """The n orders with the largest rounded net total, ties to the smaller id."""
    t = as_tables(source, data_dir)
    totals = order_totals(t.lines()).select("order_id", r2("net_sum").alias("total_amount"))
    return totals.orderBy(F.desc("total_amount"), F.asc("order_id")).limit(n)


TOP_ORDERS_BY_REVENUE_SQL = f"""
WITH {LINES_CTE}
SELECT order_id, {r2_sql(f"sum({net_sql()})")} AS total_amount
FROM l GROUP BY order_id
ORDER BY total_amount DESC, order_id
LIMIT 1
"""

# ---------------------------------------------------------------- customers


def frequent_customers(source, data_dir=None, more_than: int = 5) -> DataFrame:
    """Company names with strictly more than ``more_than`` orders (namesakes merge)."""
    t = as_tables(source, data_dir)
    return (_orders_per_customer(t).groupBy("company_name")
            .agg(F.sum("n").cast("bigint").alias("count_of_order"))
            .where(F.col("count_of_order") > more_than))


FREQUENT_CUSTOMERS_SQL = f"""
WITH {ORDERS_CTE}
SELECT c.company_name, count(*) AS count_of_order
FROM o JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.company_name
HAVING count(*) > 5
"""


def customer_avg_order_value(source, data_dir=None) -> DataFrame:
    """Mean of the rounded order totals per company name, rounded to cents.

    Orders without lines and orders without a known customer drop out.
    """
    t = as_tables(source, data_dir)
    totals = order_totals(t.lines()).select("order_id", r2("net_sum").alias("total"))
    per_customer = (totals.join(t.orders().select("order_id", "customer_id"), "order_id")
                    .groupBy("customer_id")
                    .agg(F.sum("total").alias("s"), F.count(F.lit(1)).alias("n")))
    return (per_customer.join(t.customers().select("customer_id", "company_name"), "customer_id")
            .groupBy("company_name").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
            .select("company_name", mean_r2("s", "n").alias("avg_amount")))


CUSTOMER_AVG_ORDER_VALUE_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
tot AS (SELECT order_id, round(sum({net_sql()}), 2) AS total FROM l GROUP BY order_id)
SELECT c.company_name, {mean2_sql("sum(tot.total)", "count(*)")} AS avg_amount
FROM tot JOIN o ON o.order_id = tot.order_id
JOIN customers c ON c.customer_id = o.customer_id
GROUP BY c.company_name
"""


def frequent_customer_order_share(source, data_dir=None, more_than: int = 5) -> DataFrame:
    """Frequent company names with their percentage of all orders.

    The denominator counts every distinct order id, including orders with a
    null or unknown customer.
    """
    t = as_tables(source, data_dir)
    return (frequent_customers(t, more_than=more_than)
            .select("company_name", F.col("count_of_order").alias("count_order"),
                    pct_r2("count_of_order", _order_count(t)).alias("percent_order")))


FREQUENT_CUSTOMER_ORDER_SHARE_SQL = f"""
WITH {ORDERS_CTE},
total AS (SELECT count(DISTINCT order_id) AS n FROM order_headers)
SELECT c.company_name, count(*) AS count_order,
       {pct_sql("count(*)", "any_value(total.n)")} AS percent_order
FROM o JOIN customers c ON c.customer_id = o.customer_id CROSS JOIN total
GROUP BY c.company_name
HAVING count(*) > 5
"""


def customers_above_avg_spend(source, data_dir=None) -> DataFrame:
    """Company names whose rounded gross spend is above the rounded mean over names.

    Gross ignores discounts. The mean is taken over the unrounded per-name sums.
    """
    t = as_tables(source, data_dir)
    per_order = t.lines().groupBy("order_id").agg(F.sum(gross()).alias("g"))
    per_customer = (per_order.join(t.orders().select("order_id", "customer_id"), "order_id")
                    .groupBy("customer_id").agg(F.sum("g").alias("g")))
    per_name = (per_customer.join(t.customers().select("customer_id", "company_name"), "customer_id")
                .groupBy("company_name").agg(F.sum("g").alias("s")))
    threshold = per_name.agg(mean_r2(F.sum("s"), F.count(F.lit(1)))).scalar()
    return (per_name.select("company_name", r2("s").alias("avg_amount"))
            .where(F.col("avg_amount") > threshold))


CUSTOMERS_ABOVE_AVG_SPEND_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
s AS (SELECT c.company_name, sum({gross_sql("l.")}) AS s
      FROM customers c JOIN o ON o.customer_id = c.customer_id JOIN l ON l.order_id = o.order_id
      GROUP BY c.company_name),
th AS (SELECT {mean2_sql("sum(s)", "count(*)")} AS v FROM s)
SELECT company_name, {r2_sql("s")} AS avg_amount
FROM s, th WHERE {r2_sql("s")} > th.v
"""

# ---------------------------------------------------------------- employees


def top_employees_by_orders(source, data_dir=None, n: int = 5) -> DataFrame:
    """The n employees (by id) with the most orders, ties to the smaller id."""
    t = as_tables(source, data_dir)
    return (_orders_per_employee(t)
            .orderBy(F.desc("n"), F.asc("employee_id")).limit(n)
            .select("full_name", F.col("n").cast("bigint").alias("count_of_order")))


TOP_EMPLOYEES_BY_ORDERS_SQL = f"""
WITH {ORDERS_CTE}
SELECT e.first_name || ' ' || e.last_name AS full_name, count(*) AS count_of_order
FROM o JOIN employees e ON e.employee_id = o.employee_id
GROUP BY e.employee_id, e.first_name, e.last_name
ORDER BY count_of_order DESC, e.employee_id
LIMIT 5
"""


def busiest_employee_share(source, data_dir=None, n: int = 1) -> DataFrame:
    """The employee with the most orders and their share of orders with a known employee."""
    t = as_tables(source, data_dir)
    counts = _orders_per_employee(t)
    total = counts.agg(F.sum("n")).scalar()
    return (counts.select("employee_id", pct_r2("n", total).alias("percent_of_total_order"))
            .orderBy(F.desc("percent_of_total_order"), F.asc("employee_id")).limit(n))


BUSIEST_EMPLOYEE_SHARE_SQL = f"""
WITH {ORDERS_CTE},
cnt AS (SELECT o.employee_id, count(*) AS n FROM o JOIN employees e ON e.employee_id = o.employee_id
        GROUP BY o.employee_id),
tot AS (SELECT sum(n) AS t FROM cnt)
SELECT employee_id, {pct_sql("n", "t")} AS percent_of_total_order
FROM cnt, tot
ORDER BY percent_of_total_order DESC, employee_id
LIMIT 1
"""


def employee_orders_vs_average(source, data_dir=None) -> DataFrame:
    """Orders per employee full name, the rounded mean over names, and the difference."""
    t = as_tables(source, data_dir)
    per_name = (_orders_per_employee(t).groupBy("full_name")
                .agg(F.sum("n").cast("bigint").alias("count_order_of_employee")))
    avg = per_name.agg(mean_r2(F.sum("count_order_of_employee"), F.count(F.lit(1)))).scalar()
    return per_name.select(
        "full_name", "count_order_of_employee", avg.alias("total_avg"),
        (F.col("count_order_of_employee") - avg).cast("decimal(38,2)").alias("difference"))


EMPLOYEE_ORDERS_VS_AVERAGE_SQL = f"""
WITH {ORDERS_CTE},
cnt AS (SELECT e.first_name || ' ' || e.last_name AS full_name, count(*) AS c
        FROM o JOIN employees e ON e.employee_id = o.employee_id GROUP BY 1),
a AS (SELECT {mean2_sql("sum(c)", "count(*)")} AS v FROM cnt)
SELECT full_name, c AS count_order_of_employee, a.v AS total_avg,
       CAST(c - a.v AS DECIMAL(38,2)) AS difference
FROM cnt, a
"""


def employees_with_orders(source, data_dir=None) -> DataFrame:
    """Employees whose id appears on at least one order header."""
    t = as_tables(source, data_dir)
    takers = t.raw("order_headers").select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    return (t.employees().join(takers, "employee_id", "left_semi")
            .select("employee_id", full_name().alias("full_name")))


EMPLOYEES_WITH_ORDERS_SQL = """
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS full_name
FROM employees e
WHERE EXISTS (SELECT 1 FROM order_headers o WHERE o.employee_id = e.employee_id)
"""

# ---------------------------------------------------------------- suppliers


def supplier_shipping_lag(source, data_dir=None) -> DataFrame:
    """Line-weighted mean shipping days per supplier, slowest first, with the step
    from the previous supplier.

    Days per line are summed per product, then per supplier. The previous
    supplier in the ranking is found by a distributed numbering and a join on
    position, so no step holds all suppliers in one task.
    """
    t = as_tables(source, data_dir)
    shipped = (t.orders().where(F.col("shipped_date").isNotNull())
               .select("order_id", days_between("shipped_date", "order_date").alias("days")))
    per_product = (t.lines().select("order_id", "product_id").join(shipped, "order_id")
                   .groupBy("product_id")
                   .agg(F.sum("days").alias("d"), F.count("days").alias("n")))
    per_supplier = (per_product.join(t.products().select("product_id", "supplier_id"), "product_id")
                    .groupBy("supplier_id").agg(F.sum("d").alias("d"), F.sum("n").alias("n")))
    named = per_supplier.join(t.suppliers().select("supplier_id", "company_name"), "supplier_id")
    avg = F.when(F.col("n") > 0, mean_r2("d", "n")).cast("decimal(38,2)")
    ranked = named.select("supplier_id", "company_name", avg.alias("avg_shipping_time"))
    order = [F.col("avg_shipping_time").desc_nulls_last(), F.col("supplier_id").asc()]
    return (neighbour_value(ranked, order, "avg_shipping_time", "prev_supplier_time", offset=-1)
            .withColumn("difference",
                        (F.col("avg_shipping_time") - F.col("prev_supplier_time")).cast("decimal(38,2)"))
            .orderBy(*order))


SUPPLIER_SHIPPING_LAG_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
a AS (SELECT s.supplier_id, s.company_name,
             CASE WHEN count(date_diff('day', o.order_date, o.shipped_date)) > 0 THEN
             {cents_ratio_sql("100 * sum(date_diff('day', o.order_date, o.shipped_date))",
                              "count(date_diff('day', o.order_date, o.shipped_date))")} END
             AS avg_shipping_time
      FROM o JOIN l ON l.order_id = o.order_id
      JOIN products p ON p.product_id = l.product_id
      JOIN suppliers s ON s.supplier_id = p.supplier_id
      WHERE o.shipped_date IS NOT NULL
      GROUP BY s.supplier_id, s.company_name)
SELECT supplier_id, company_name, avg_shipping_time,
       lag(avg_shipping_time) OVER w AS prev_supplier_time,
       CAST(avg_shipping_time - lag(avg_shipping_time) OVER w AS DECIMAL(38,2)) AS difference
FROM a
WINDOW w AS (ORDER BY avg_shipping_time DESC, supplier_id)
"""

# ---------------------------------------------------------------- by month


def monthly_revenue_running_total(source, data_dir=None) -> DataFrame:
    """Net revenue per calendar month and the running total over all months.

    The running total adds unrounded monthly sums and rounds at the end. The
    ordered window sees one row per month.
    """
    t = as_tables(source, data_dir)
    dated = t.orders().where(F.col("order_date").isNotNull()).select(
        "order_id", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
    per_order = order_totals(t.lines()).select("order_id", "net_sum")
    monthly = (per_order.join(dated, "order_id")
               .groupBy("order_year", "order_month").agg(F.sum("net_sum").alias("m")))
    w = (Window.orderBy("order_year", "order_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("order_year", "order_month", r2("m").alias("monthly_revenue"),
                          r2(F.sum("m").over(w)).alias("running_total"))


MONTHLY_REVENUE_RUNNING_TOTAL_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
m AS (SELECT CAST(year(o.order_date) AS INTEGER) AS order_year,
             CAST(month(o.order_date) AS INTEGER) AS order_month, sum({net_sql("l.")}) AS m
      FROM o JOIN l ON l.order_id = o.order_id
      WHERE o.order_date IS NOT NULL
      GROUP BY 1, 2)
SELECT order_year, order_month, {r2_sql("m")} AS monthly_revenue,
       {r2_sql("sum(m) OVER (ORDER BY order_year, order_month ROWS UNBOUNDED PRECEDING)")} AS running_total
FROM m
"""


def _rounded_order_totals_with_dates(t) -> DataFrame:
    totals = order_totals(t.lines()).select("order_id", r2("net_sum").alias("total_amount"))
    return totals.join(t.orders().select("order_id", "order_date"), "order_id")


def top_order_per_month(source, data_dir=None) -> DataFrame:
    """Each month's largest order by rounded net total, ties kept.

    The monthly maximum is an aggregate joined back on (year, month, total), so
    no window has to hold a whole month of orders in one task.
    """
    t = as_tables(source, data_dir)
    dated = (_rounded_order_totals_with_dates(t).where(F.col("order_date").isNotNull())
             .select("order_id", F.year("order_date").alias("year_order"),
                     F.month("order_date").alias("month_order"),
                     F.col("total_amount").alias("monthly_revenue")))
    best = dated.groupBy("year_order", "month_order").agg(F.max("monthly_revenue").alias("monthly_revenue"))
    return (dated.join(best, ["year_order", "month_order", "monthly_revenue"])
            .select("order_id", "year_order", "month_order", "monthly_revenue",
                    F.lit(1).alias("rating")))


TOP_ORDER_PER_MONTH_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
t AS (SELECT o.order_id, CAST(year(o.order_date) AS INTEGER) AS year_order,
             CAST(month(o.order_date) AS INTEGER) AS month_order,
             {r2_sql(f"sum({net_sql('l.')})")} AS monthly_revenue
      FROM o JOIN l ON l.order_id = o.order_id
      WHERE o.order_date IS NOT NULL
      GROUP BY o.order_id, o.order_date),
r AS (SELECT *, dense_rank() OVER (PARTITION BY year_order, month_order ORDER BY monthly_revenue DESC) AS rating
      FROM t)
SELECT order_id, year_order, month_order, monthly_revenue, CAST(rating AS INTEGER) AS rating
FROM r WHERE rating = 1
"""

# ---------------------------------------------------------------- date windows


def last_week_orders(source, data_dir=None, days: int = 7) -> DataFrame:
    """Orders dated from the latest order date minus ``days`` up to it, inclusive."""
    t = as_tables(source, data_dir)
    latest = t.raw("order_headers").agg(F.max("order_date")).scalar()
    return (t.orders(where=F.col("order_date").between(F.date_sub(latest, days), latest))
            .select("order_id", "order_date"))


LAST_WEEK_ORDERS_SQL = """
SELECT DISTINCT order_id, order_date FROM order_headers
WHERE order_date BETWEEN (SELECT max(order_date) FROM order_headers) - 7
                     AND (SELECT max(order_date) FROM order_headers)
"""


def last_week_orders_range_join(source, data_dir=None, days: int = 7) -> DataFrame:
    """The rows of :func:`last_week_orders`, written as a range join against a
    one-row table of bounds (broadcast: it always has exactly one row)."""
    t = as_tables(source, data_dir)
    bounds = (t.raw("order_headers").agg(F.max("order_date").alias("hi"))
              .select(F.date_sub("hi", days).alias("lo"), "hi"))
    # Rows out of range go before copies are looked for, so few are shuffled.
    stored = t.raw("order_headers").select("order_id", "order_date", "customer_id")
    recent = stored.join(F.broadcast(bounds), stored["order_date"].between(bounds["lo"], bounds["hi"]))
    return t.orders(stored=recent).select("order_id", "order_date")


def order_size_bands(source, data_dir=None, low: int = 500, high: int = 2000,
                     labels=("small", "medium", "large")) -> DataFrame:
    """Every order with lines, its rounded total and its size band.

    Totals above ``high`` are large, below ``low`` small; both bounds are medium.
    """
    t = as_tables(source, data_dir)
    return (_rounded_order_totals_with_dates(t)
            .select("order_id", "order_date", "total_amount",
                    band("total_amount", low, high, *labels).alias("order_size")))


ORDER_SIZE_BANDS_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
t AS (SELECT o.order_id, o.order_date, {r2_sql(f"sum({net_sql('l.')})")} AS total_amount
      FROM o JOIN l ON l.order_id = o.order_id GROUP BY o.order_id, o.order_date)
SELECT order_id, order_date, total_amount,
       CASE WHEN total_amount > 2000 THEN 'large' WHEN total_amount < 500 THEN 'small'
            ELSE 'medium' END AS order_size
FROM t
"""


def latest_year_order_customers(source, data_dir=None) -> DataFrame:
    """Company name of every order dated in the data's latest year, one row per order."""
    t = as_tables(source, data_dir)
    latest_year = t.raw("order_headers").agg(F.max(F.year("order_date"))).scalar()
    lo, hi = year_bounds(latest_year)
    in_year = t.orders(where=(F.col("order_date") >= lo) & (F.col("order_date") < hi))
    return (in_year.select("customer_id")
            .join(t.customers().select("customer_id", "company_name"), "customer_id")
            .select("company_name"))


LATEST_YEAR_ORDER_CUSTOMERS_SQL = f"""
WITH {ORDERS_CTE}
SELECT c.company_name
FROM o JOIN customers c ON c.customer_id = o.customer_id
WHERE year(o.order_date) = (SELECT max(year(order_date)) FROM order_headers)
"""


def inactive_customers(source, data_dir=None, as_of=dt.date(2024, 12, 31), months: int = 6) -> DataFrame:
    """Customers with no order dated after ``as_of`` minus ``months`` (no upper bound),
    including customers who never ordered. Namesakes repeat."""
    t = as_tables(source, data_dir)
    cutoff = F.add_months(F.lit(as_of), -months)
    # Copies of an order don't matter here, so the stored rows go straight to distinct ids.
    active = (t.raw("order_headers").where((F.col("order_date") > cutoff) & F.col("customer_id").isNotNull())
              .select(trim_trailing(F.col("customer_id")).alias("customer_id")).distinct())
    return t.customers().join(active, "customer_id", "left_anti").select("company_name")


INACTIVE_CUSTOMERS_SQL = """
SELECT c.company_name FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers o
                  WHERE rtrim(o.customer_id) = c.customer_id AND o.order_date > DATE '2024-06-30')
"""

# ---------------------------------------------------------------- products


def top_priced_products_per_category(source, data_dir=None, n: int = 5) -> DataFrame:
    """Up to n products per category name by list price, null prices first, ties
    to the smaller product id. The rank filter right after the window lets Spark
    cut each group early (a group limit before the shuffle)."""
    t = as_tables(source, data_dir)
    joined = (t.products().select("product_id", "product_name", "category_id",
                                  price2("unit_price").alias("price"))
              .join(t.categories().select("category_id", "category_name"), "category_id"))
    w = Window.partitionBy("category_name").orderBy(F.desc_nulls_first("price"), F.asc("product_id"))
    return (joined.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
            .select("category_name", "product_name"))


TOP_PRICED_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category_name, product_name FROM (
  SELECT c.category_name, p.product_name,
         row_number() OVER (PARTITION BY c.category_name
                            ORDER BY CAST(p.unit_price AS DECIMAL(12,2)) DESC NULLS FIRST, p.product_id) AS rn
  FROM products p JOIN categories c ON c.category_id = p.category_id) t
WHERE rn <= 5
"""


def product_avg_price_in_period(source, data_dir=None, start=dt.date(2024, 7, 1),
                                end=dt.date(2024, 12, 31)) -> DataFrame:
    """One row per order line dated in [start, end], with the mean list price of
    its product name over those lines (unrounded, as a double).

    The mean is an aggregate per name joined back to the lines, so a product
    on a tenth of all lines does not become one window partition.
    """
    t = as_tables(source, data_dir)
    in_period = t.orders(where=F.col("order_date").between(F.lit(start), F.lit(end))).select("order_id")
    kept = t.lines().select("order_id", "product_id").join(in_period, "order_id")
    named = t.products().select("product_id", "product_name", price2("unit_price").alias("price"))
    per_product = kept.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = (per_product.join(named, "product_id")
                .groupBy("product_name")
                .agg(F.sum(F.col("price") * F.col("n")).alias("s"),
                     F.sum(F.when(F.col("price").isNotNull(), F.col("n"))).alias("c"))
                .select("product_name", (F.col("s").cast("double") / F.col("c")).alias("avg_price")))
    return (kept.join(named.select("product_id", "product_name"), "product_id")
            .join(per_name, "product_name").select("product_name", "avg_price"))


PRODUCT_AVG_PRICE_IN_PERIOD_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
k AS (SELECT p.product_name, CAST(p.unit_price AS DECIMAL(12,2)) AS price
      FROM products p JOIN l ON l.product_id = p.product_id JOIN o ON o.order_id = l.order_id
      WHERE o.order_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31')
SELECT product_name,
       CAST(sum(price) OVER (PARTITION BY product_name) AS DOUBLE)
         / count(price) OVER (PARTITION BY product_name) AS avg_price
FROM k
"""


def product_share_of_category(source, data_dir=None) -> DataFrame:
    """Each product name's share of its category's order lines, rounded to cents."""
    t = as_tables(source, data_dir)
    per_product = t.lines().groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    per_name = (per_product
                .join(t.products().select("product_id", "product_name", "category_id"), "product_id")
                .join(t.categories().select("category_id", "category_name"), "category_id")
                .groupBy("category_id", "category_name", "product_name")
                .agg(F.sum("n").cast("bigint").alias("count_of_product")))
    totals = per_name.groupBy("category_id").agg(F.sum("count_of_product").alias("_total"))
    return (per_name.join(totals, "category_id")
            .select("category_name", "product_name", "count_of_product",
                    pct_r2("count_of_product", F.col("_total")).alias("percent")))


PRODUCT_SHARE_OF_CATEGORY_SQL = f"""
WITH {LINES_CTE},
c AS (SELECT cat.category_id, cat.category_name, p.product_name, count(*) AS n
      FROM categories cat JOIN products p ON p.category_id = cat.category_id
      JOIN l ON l.product_id = p.product_id
      GROUP BY cat.category_id, cat.category_name, p.product_name)
SELECT category_name, product_name, n AS count_of_product,
       {pct_sql("n", "sum(n) OVER (PARTITION BY category_id)")} AS percent
FROM c
"""
