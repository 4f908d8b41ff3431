"""Scorecards and trend reports: one row per customer, product, employee,
supplier, shipper-year, category-year or month.

Each scorecard aggregates the fact rows once per entity key (map-side partial
aggregation makes a customer with a third of all orders no slower than any
other), then left-joins the entity table so entities without activity still
get a row with zeros or nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import (band, days_between, full_name, mean_r2, net, order_totals,
                                           pct_r2, price2, r2, year_bounds)
from ordersight.functions.sqltext import (LINES_CTE, ORDERS_CTE, cents_ratio_sql, mean2_sql,
                                          net_sql, pct_sql, r2_sql)
from ordersight.sources.tables import as_tables




def _orders_with_totals(t) -> DataFrame:
    """Distinct orders with their unrounded net sum (null when the order has no lines)."""
    totals = order_totals(t.lines()).select("order_id", "net_sum")
    return t.orders().join(totals, "order_id", "left")


def customer_scorecard(source, data_dir=None) -> DataFrame:
    """Per customer: orders, net spend, mean order value, first and last order,
    status and share of all orders."""
    t = as_tables(source, data_dir)
    total_orders = t.orders().agg(F.count(F.lit(1))).scalar()
    per_customer = (_orders_with_totals(t).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("order_count"),
                         F.sum("net_sum").alias("net_sum"),
                         F.sum(r2("net_sum")).alias("rounded_sum"),
                         F.count("net_sum").alias("orders_with_lines"),
                         F.min("order_date").alias("first_order_date"),
                         F.max("order_date").alias("last_order_date")))
    n = F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint")
    return (t.customers().select("customer_id", "company_name").join(per_customer, "customer_id", "left")
            .select("customer_id", "company_name", n.alias("order_count"),
                    r2(F.coalesce(F.col("net_sum"), F.lit(0))).alias("net_total"),
                    F.when(F.col("orders_with_lines") > 0, mean_r2("rounded_sum", "orders_with_lines"))
                    .cast("decimal(38,2)").alias("avg_order_value"),
                    "first_order_date", "last_order_date",
                    F.when(n > 0, F.lit("active")).otherwise(F.lit("inactive")).alias("status"),
                    pct_r2(n, total_orders).alias("share_pct")))


CUSTOMER_SCORECARD_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
tot AS (SELECT order_id, sum({net_sql()}) AS s FROM l GROUP BY order_id),
ot AS (SELECT o.*, tot.s FROM o LEFT JOIN tot ON tot.order_id = o.order_id),
pc AS (SELECT customer_id, count(*) AS n, sum(s) AS s, sum(round(s, 2)) AS rs, count(s) AS nl,
              min(order_date) AS f, max(order_date) AS la
       FROM ot WHERE customer_id IS NOT NULL GROUP BY customer_id),
allo AS (SELECT count(*) AS t FROM o)
SELECT c.customer_id, c.company_name, coalesce(pc.n, 0) AS order_count,
       {r2_sql("coalesce(pc.s, 0)")} AS net_total,
       CASE WHEN pc.nl > 0 THEN {mean2_sql("pc.rs", "pc.nl")} END AS avg_order_value,
       pc.f AS first_order_date, pc.la AS last_order_date,
       CASE WHEN coalesce(pc.n, 0) > 0 THEN 'active' ELSE 'inactive' END AS status,
       {pct_sql("coalesce(pc.n, 0)", "allo.t")} AS share_pct
FROM customers c LEFT JOIN pc ON pc.customer_id = c.customer_id CROSS JOIN allo
"""


def product_scorecard(source, data_dir=None, labels=("cheap", "medium", "expensive")) -> DataFrame:
    """Per product: category, lines, units, net revenue, price band and stock."""
    t = as_tables(source, data_dir)
    per_product = (t.lines().groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units_sold"),
                        F.sum(net()).alias("net_sum")))
    categories = t.categories().select("category_id", "category_name")
    return (t.products().join(per_product, "product_id", "left").join(categories, "category_id", "left")
            .select("product_id", "product_name", "category_name",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
                    r2(F.coalesce(F.col("net_sum"), F.lit(0))).alias("net_revenue"),
                    band(price2("unit_price"), 10, 50, *labels).alias("price_category"),
                    F.col("units_in_stock").cast("int").alias("units_in_stock")))


PRODUCT_SCORECARD_SQL = f"""
WITH {LINES_CTE},
pp AS (SELECT product_id, count(*) AS n, sum(quantity) AS u, sum({net_sql()}) AS s FROM l GROUP BY product_id)
SELECT p.product_id, p.product_name, c.category_name, coalesce(pp.n, 0) AS line_count,
       CAST(coalesce(pp.u, 0) AS BIGINT) AS units_sold, {r2_sql("coalesce(pp.s, 0)")} AS net_revenue,
       CASE WHEN CAST(p.unit_price AS DECIMAL(12,2)) < 10 THEN 'cheap'
            WHEN CAST(p.unit_price AS DECIMAL(12,2)) > 50 THEN 'expensive' ELSE 'medium' END AS price_category,
       CAST(p.units_in_stock AS INTEGER) AS units_in_stock
FROM products p LEFT JOIN pp ON pp.product_id = p.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
"""


def employee_scorecard(source, data_dir=None) -> DataFrame:
    """Per employee: manager, orders taken, net revenue, shipped orders and mean shipping days."""
    t = as_tables(source, data_dir)
    days = days_between("shipped_date", "order_date")
    per_emp = (_orders_with_totals(t).where(F.col("employee_id").isNotNull())
               .groupBy("employee_id")
               .agg(F.count(F.lit(1)).alias("order_count"), F.sum("net_sum").alias("net_sum"),
                    F.count("shipped_date").alias("shipped_orders"),
                    F.sum(days).alias("ship_days"), F.count(days).alias("timed")))
    return (t.employees().join(per_emp, "employee_id", "left")
            .select("employee_id", full_name().alias("full_name"), F.col("reports_to").alias("manager_id"),
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    r2(F.coalesce(F.col("net_sum"), F.lit(0))).alias("net_revenue"),
                    F.coalesce("shipped_orders", F.lit(0)).cast("bigint").alias("shipped_orders"),
                    F.when(F.col("timed") > 0, mean_r2("ship_days", "timed"))
                    .cast("decimal(38,2)").alias("avg_ship_days")))


EMPLOYEE_SCORECARD_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
tot AS (SELECT order_id, sum({net_sql()}) AS s FROM l GROUP BY order_id),
pe AS (SELECT o.employee_id, count(*) AS n, sum(tot.s) AS s, count(o.shipped_date) AS sh,
              sum(date_diff('day', o.order_date, o.shipped_date)) AS d,
              count(date_diff('day', o.order_date, o.shipped_date)) AS dn
       FROM o LEFT JOIN tot ON tot.order_id = o.order_id
       WHERE o.employee_id IS NOT NULL GROUP BY o.employee_id)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS full_name, e.reports_to AS manager_id,
       coalesce(pe.n, 0) AS order_count, {r2_sql("coalesce(pe.s, 0)")} AS net_revenue,
       coalesce(pe.sh, 0) AS shipped_orders,
       CASE WHEN pe.dn > 0 THEN {cents_ratio_sql("100 * pe.d", "pe.dn")} END AS avg_ship_days
FROM employees e LEFT JOIN pe ON pe.employee_id = e.employee_id
"""


def supplier_scorecard(source, data_dir=None) -> DataFrame:
    """Per supplier: products, lines, units, net revenue and line-weighted shipping days."""
    t = as_tables(source, data_dir)
    dates = t.orders().select("order_id", F.when(F.col("shipped_date").isNotNull(),
                                                 days_between("shipped_date", "order_date")).alias("days"))
    per_product = (t.lines().join(dates, "order_id", "left")
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u"),
                        F.sum(net()).alias("s"), F.sum("days").alias("d"), F.count("days").alias("dn")))
    products = t.products().select("product_id", "supplier_id")
    per_supplier = (per_product.join(products, "product_id")
                    .groupBy("supplier_id")
                    .agg(F.sum("n").alias("n"), F.sum("u").alias("u"), F.sum("s").alias("s"),
                         F.sum("d").alias("d"), F.sum("dn").alias("dn")))
    product_count = products.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("product_count"))
    return (t.suppliers().select("supplier_id", "company_name")
            .join(product_count, "supplier_id", "left").join(per_supplier, "supplier_id", "left")
            .select("supplier_id", "company_name",
                    F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("u", F.lit(0)).cast("bigint").alias("units_sold"),
                    r2(F.coalesce(F.col("s"), F.lit(0))).alias("net_revenue"),
                    F.when(F.col("dn") > 0, mean_r2("d", "dn")).cast("decimal(38,2)")
                    .alias("avg_shipping_time")))


SUPPLIER_SCORECARD_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
lp AS (SELECT p.supplier_id, count(*) AS n, sum(l.quantity) AS u, sum({net_sql('l.')}) AS s,
              sum(CASE WHEN o.shipped_date IS NOT NULL THEN date_diff('day', o.order_date, o.shipped_date) END) AS d,
              count(date_diff('day', o.order_date, o.shipped_date)) AS dn
       FROM l JOIN products p ON p.product_id = l.product_id
       LEFT JOIN o ON o.order_id = l.order_id
       GROUP BY p.supplier_id),
pc AS (SELECT supplier_id, count(*) AS c FROM products GROUP BY supplier_id)
SELECT s.supplier_id, s.company_name, coalesce(pc.c, 0) AS product_count, coalesce(lp.n, 0) AS line_count,
       CAST(coalesce(lp.u, 0) AS BIGINT) AS units_sold, {r2_sql("coalesce(lp.s, 0)")} AS net_revenue,
       CASE WHEN lp.dn > 0 THEN {cents_ratio_sql("100 * lp.d", "lp.dn")} END AS avg_shipping_time
FROM suppliers s LEFT JOIN pc ON pc.supplier_id = s.supplier_id LEFT JOIN lp ON lp.supplier_id = s.supplier_id
"""


def category_year_growth(source, data_dir=None) -> DataFrame:
    """Net revenue per category and year, the previous year's, and the growth percentage."""
    t = as_tables(source, data_dir)
    years = t.orders().where(F.col("order_date").isNotNull()).select(
        "order_id", F.year("order_date").alias("order_year"))
    per_product = (t.lines().join(years, "order_id")
                   .groupBy("product_id", "order_year").agg(F.sum(net()).alias("s")))
    categories = t.categories().select("category_id", "category_name")
    per_cat = (per_product.join(t.products().select("product_id", "category_id"), "product_id")
               .join(categories, "category_id")
               .groupBy("category_id", "category_name", "order_year").agg(F.sum("s").alias("r")))
    prev = per_cat.select("category_id", (F.col("order_year") + 1).alias("order_year"), F.col("r").alias("p"))
    scale = F.lit(10000)
    growth = F.when(F.col("p").isNotNull() & (F.col("p") != 0),
                    pct_r2((F.col("r") - F.col("p")) * scale, F.col("p") * scale))
    return (per_cat.join(prev, ["category_id", "order_year"], "left")
            .select("category_id", "category_name", "order_year", r2("r").alias("revenue"),
                    r2("p").alias("prev_revenue"), growth.cast("decimal(38,2)").alias("growth_pct")))


CATEGORY_YEAR_GROWTH_SQL = f"""
WITH {LINES_CTE}, {ORDERS_CTE},
r AS (SELECT c.category_id, c.category_name, CAST(year(o.order_date) AS INTEGER) AS order_year,
             sum({net_sql('l.')}) AS r
      FROM l JOIN o ON o.order_id = l.order_id JOIN products p ON p.product_id = l.product_id
      JOIN categories c ON c.category_id = p.category_id
      WHERE o.order_date IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT a.category_id, a.category_name, a.order_year, {r2_sql("a.r")} AS revenue, {r2_sql("b.r")} AS prev_revenue,
       CASE WHEN b.r IS NOT NULL AND b.r <> 0 THEN
         {cents_ratio_sql("10000 * ((a.r - b.r) * 10000)", "b.r * 10000")} END AS growth_pct
FROM r a LEFT JOIN r b ON b.category_id = a.category_id AND b.order_year = a.order_year - 1
"""


def new_customers_latest_year(source, data_dir=None) -> DataFrame:
    """Known customers with orders in the latest year and none in the year before."""
    t = as_tables(source, data_dir)
    y = t.raw("order_headers").agg(F.max(F.year("order_date"))).scalar()
    lo, _ = year_bounds(y - 1)
    _, hi = year_bounds(y)
    recent = (t.orders(where=(F.col("order_date") >= lo) & (F.col("order_date") < hi)
                                & F.col("customer_id").isNotNull())
              .withColumn("in_y", F.year("order_date") == y))
    per_customer = (recent.groupBy("customer_id")
                    .agg(F.count(F.when(F.col("in_y"), 1)).alias("orders_in_year"),
                         F.count(F.when(~F.col("in_y"), 1)).alias("before")))
    return (per_customer.where((F.col("orders_in_year") > 0) & (F.col("before") == 0))
            .join(t.customers().select("customer_id", "company_name"), "customer_id")
            .select("customer_id", "company_name", F.col("orders_in_year").cast("bigint")))


NEW_CUSTOMERS_LATEST_YEAR_SQL = f"""
WITH {ORDERS_CTE},
y AS (SELECT max(year(order_date)) AS y FROM o)
SELECT c.customer_id, c.company_name, count(*) AS orders_in_year
FROM customers c JOIN o ON o.customer_id = c.customer_id, y
WHERE year(o.order_date) = y.y
  AND NOT EXISTS (SELECT 1 FROM o o2 WHERE o2.customer_id = c.customer_id AND year(o2.order_date) = y.y - 1)
GROUP BY c.customer_id, c.company_name
"""


def shipper_performance(source, data_dir=None) -> DataFrame:
    """Per shipper and order year: orders, shipped, mean shipping days, late orders, freight."""
    t = as_tables(source, data_dir)
    days = days_between("shipped_date", "order_date")
    shipped = F.col("shipped_date").isNotNull()
    per = (t.orders().where(F.col("ship_via").isNotNull() & F.col("order_date").isNotNull())
           .groupBy(F.col("ship_via").alias("shipper_id"), F.year("order_date").alias("order_year"))
           .agg(F.count(F.lit(1)).alias("orders"), F.count(F.when(shipped, 1)).alias("shipped_orders"),
                F.sum(days).alias("d"), F.count(days).alias("timed"),
                F.count(F.when(shipped & (F.col("shipped_date") > F.col("required_date")), 1)).alias("late_orders"),
                F.sum(price2("freight")).alias("freight_total")))
    return (per.join(t.shippers().select("shipper_id", "company_name"), "shipper_id")
            .select("shipper_id", "company_name", "order_year", "orders", "shipped_orders",
                    F.when(F.col("timed") > 0, mean_r2("d", "timed"))
                    .cast("decimal(38,2)").alias("avg_ship_days"),
                    "late_orders", F.col("freight_total").cast("decimal(38,2)")))


SHIPPER_PERFORMANCE_SQL = f"""
WITH {ORDERS_CTE}
SELECT s.shipper_id, s.company_name, CAST(year(o.order_date) AS INTEGER) AS order_year, count(*) AS orders,
       count(o.shipped_date) AS shipped_orders,
       CASE WHEN count(date_diff('day', o.order_date, o.shipped_date)) > 0 THEN
         {cents_ratio_sql("100 * sum(date_diff('day', o.order_date, o.shipped_date))",
                          "count(date_diff('day', o.order_date, o.shipped_date))")}
       END AS avg_ship_days,
       count(*) FILTER (WHERE o.shipped_date > o.required_date) AS late_orders,
       CAST(sum(CAST(o.freight AS DECIMAL(12,2))) AS DECIMAL(38,2)) AS freight_total
FROM o JOIN shippers s ON s.shipper_id = o.ship_via
WHERE o.order_date IS NOT NULL
GROUP BY s.shipper_id, s.company_name, year(o.order_date)
"""


def monthly_customer_activity(source, data_dir=None) -> DataFrame:
    """Per month: orders, distinct ordering (known) customers, and first-time customers.

    Distinct customers are counted in two aggregation steps (month-customer,
    then month), which Spark combines map-side.
    """
    t = as_tables(source, data_dir)
    dated = (t.orders().where(F.col("order_date").isNotNull())
             .withColumn("order_year", F.year("order_date")).withColumn("order_month", F.month("order_date")))
    counts = dated.groupBy("order_year", "order_month").agg(F.count(F.lit(1)).alias("orders"))
    known = dated.join(t.customers().select("customer_id"), "customer_id", "left_semi")
    active = (known.groupBy("order_year", "order_month", "customer_id").agg(F.lit(1).alias("_one"))
              .groupBy("order_year", "order_month").agg(F.count(F.lit(1)).alias("active_customers")))
    first = (known.groupBy("customer_id").agg(F.min("order_date").alias("d"))
             .groupBy(F.year("d").alias("order_year"), F.month("d").alias("order_month"))
             .agg(F.count(F.lit(1)).alias("new_customers")))
    return (counts.join(active, ["order_year", "order_month"], "left")
            .join(first, ["order_year", "order_month"], "left")
            .select("order_year", "order_month", F.col("orders").cast("bigint"),
                    F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
                    F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers")))


MONTHLY_CUSTOMER_ACTIVITY_SQL = f"""
WITH {ORDERS_CTE},
d AS (SELECT *, CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m
      FROM o WHERE order_date IS NOT NULL),
k AS (SELECT * FROM d WHERE customer_id IN (SELECT customer_id FROM customers)),
f AS (SELECT customer_id, min(order_date) AS first FROM k GROUP BY customer_id),
nc AS (SELECT CAST(year(first) AS INTEGER) AS y, CAST(month(first) AS INTEGER) AS m, count(*) AS n
       FROM f GROUP BY 1, 2),
ac AS (SELECT y, m, count(DISTINCT customer_id) AS n FROM k GROUP BY y, m),
oc AS (SELECT y, m, count(*) AS n FROM d GROUP BY y, m)
SELECT oc.y AS order_year, oc.m AS order_month, oc.n AS orders, coalesce(ac.n, 0) AS active_customers,
       coalesce(nc.n, 0) AS new_customers
FROM oc LEFT JOIN ac ON ac.y = oc.y AND ac.m = oc.m LEFT JOIN nc ON nc.y = oc.y AND nc.m = oc.m
"""


def unshipped_order_backlog(source, data_dir=None) -> DataFrame:
    """Unshipped orders with days open (to the latest order date) and an overdue flag."""
    t = as_tables(source, data_dir)
    as_of = t.raw("order_headers").agg(F.max("order_date")).scalar()
    return (t.orders().where(F.col("shipped_date").isNull())
            .select("order_id", "order_date", "required_date",
                    F.datediff(as_of, F.col("order_date")).alias("days_open"),
                    F.coalesce(F.col("required_date") < as_of, F.lit(False)).alias("overdue")))


UNSHIPPED_ORDER_BACKLOG_SQL = f"""
WITH {ORDERS_CTE},
a AS (SELECT max(order_date) AS d FROM o)
SELECT order_id, order_date, required_date, CAST(date_diff('day', order_date, a.d) AS INTEGER) AS days_open,
       coalesce(required_date < a.d, false) AS overdue
FROM o, a WHERE shipped_date IS NULL
"""
