"""What moves volume, revenue and lateness.

* ``discount_effect_by_category``: lines, units, net revenue and discount
  given per category and discount band, to see where discounts move volume.
* ``late_shipment_drivers``: the share of shipped orders that shipped after
  their required date, per shipper, employee, ship country and order month.
* ``revenue_change_drivers``: each category's change in net revenue from year
  to year, split into units, prices, new and dropped products.

All aggregate the fact rows to their finest grain first (per product and band
or year, or per shipper, employee, country and month), so the joins and the
grouping-set expansion work on a table bounded by the dimensions, not by the
number of lines or orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import disc2, exact_ratio_r2, gross, net, pct_r2, r2
from ordersight.functions.sqltext import LINES_CTE, gross_sql, mean4_sql, net_sql, pct_sql, r2_sql
from ordersight.sources.tables import as_tables

# Discount bands on the discount rounded to 2 places: none at 0, low up to
# 0.10, medium up to 0.20, high above 0.20.
BANDS = ("none", "low", "medium", "high")


def _band(d: F.Column) -> F.Column:
    none, low, medium, high = (F.lit(b) for b in BANDS)
    return (F.when(d <= 0, none).when(d <= F.lit(0.10).cast("decimal(4,2)"), low)
            .when(d <= F.lit(0.20).cast("decimal(4,2)"), medium).otherwise(high))


def discount_effect_by_category(source, data_dir=None) -> DataFrame:
    """Per category and discount band: distinct lines, units, rounded net
    revenue and rounded discount given (gross minus net). Lines of products
    without a known category drop out; bands with no lines have no row."""
    t = as_tables(source, data_dir)
    per_product = (t.lines().groupBy("product_id", _band(disc2()).alias("discount_band"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u"),
                        F.sum(net()).alias("s"), F.sum(gross()).alias("g")))
    return (per_product.join(t.products().select("product_id", "category_id"), "product_id")
            .join(t.categories().select("category_id", "category_name"), "category_id")
            .groupBy("category_id", "category_name", "discount_band")
            .agg(F.sum("n").cast("bigint").alias("lines"), F.sum("u").cast("bigint").alias("units"),
                 F.sum("s").alias("s"), F.sum("g").alias("g"))
            .select("category_id", "category_name", "discount_band", "lines", "units",
                    r2("s").alias("net_revenue"), r2(F.col("g") - F.col("s")).alias("discount_given")))


DISCOUNT_EFFECT_BY_CATEGORY_SQL = f"""
WITH {LINES_CTE},
b AS (SELECT *, CASE WHEN CAST(discount AS DECIMAL(4,2)) <= 0 THEN 'none'
                     WHEN CAST(discount AS DECIMAL(4,2)) <= 0.10 THEN 'low'
                     WHEN CAST(discount AS DECIMAL(4,2)) <= 0.20 THEN 'medium' ELSE 'high' END AS discount_band
      FROM l)
SELECT c.category_id, c.category_name, b.discount_band, count(*) AS lines, CAST(sum(b.quantity) AS BIGINT) AS units,
       {r2_sql(f"sum({net_sql('b.')})")} AS net_revenue,
       {r2_sql(f"sum({gross_sql('b.')}) - sum({net_sql('b.')})")} AS discount_given
FROM b JOIN products p ON p.product_id = b.product_id JOIN categories c ON c.category_id = p.category_id
GROUP BY c.category_id, c.category_name, b.discount_band
"""

# Dimension names, and the grouping id of each when it is the only dimension
# kept (first dimension most significant).
DRIVERS = {"shipper": 7, "employee": 11, "ship_country": 13, "order_month": 14}


def late_shipment_drivers(source, data_dir=None) -> DataFrame:
    """Per dimension (shipper id, employee id, ship country, order month as
    yyyy-MM) and value: shipped orders with a required date, those shipped
    after it, and their percentage. A null value is an unknown one."""
    t = as_tables(source, data_dir)
    shipped = (t.orders(where=F.col("shipped_date").isNotNull() & F.col("required_date").isNotNull())
               .select(F.col("ship_via").cast("string").alias("shipper"),
                       F.col("employee_id").cast("string").alias("employee"), "ship_country",
                       F.date_format("order_date", "yyyy-MM").alias("order_month"),
                       (F.col("shipped_date") > F.col("required_date")).alias("late")))
    dims = list(DRIVERS)
    finest = shipped.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("late"), 1)).alias("nl"))
    grouped = (finest.groupingSets([[d] for d in dims], *dims)
               .agg(F.sum("n").alias("n"), F.sum("nl").alias("nl"), F.grouping_id(*dims).alias("gid")))
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for name, gid in DRIVERS.items():
        dimension = F.when(F.col("gid") == gid, F.lit(name)).otherwise(dimension)
        value = F.when(F.col("gid") == gid, F.col(name)).otherwise(value)
    return grouped.select(dimension.alias("dimension"), value.alias("value"),
                          F.col("n").cast("bigint").alias("shipped_orders"),
                          F.col("nl").cast("bigint").alias("late_orders"),
                          pct_r2("nl", F.col("n")).alias("late_pct"))


LATE_SHIPMENT_DRIVERS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers),
s AS (SELECT CAST(ship_via AS VARCHAR) AS shipper, CAST(employee_id AS VARCHAR) AS employee, ship_country,
             strftime(order_date, '%Y-%m') AS order_month, shipped_date > required_date AS late
      FROM o WHERE shipped_date IS NOT NULL AND required_date IS NOT NULL),
g AS (SELECT shipper, employee, ship_country, order_month,
             GROUPING(shipper, employee, ship_country, order_month) AS gid,
             count(*) AS n, count(*) FILTER (WHERE late) AS nl
      FROM s GROUP BY GROUPING SETS ((shipper), (employee), (ship_country), (order_month)))
SELECT CASE gid WHEN 7 THEN 'shipper' WHEN 11 THEN 'employee' WHEN 13 THEN 'ship_country'
                ELSE 'order_month' END AS dimension,
       CASE gid WHEN 7 THEN shipper WHEN 11 THEN employee WHEN 13 THEN ship_country
                ELSE order_month END AS value,
       n AS shipped_orders, nl AS late_orders, {pct_sql("nl", "n")} AS late_pct
FROM g
"""


def revenue_change_drivers(source, data_dir=None) -> DataFrame:
    """Why each category's net revenue changed from one year to the next.

    Per product sold in both years, the volume effect is what the change in units
    would have brought at the old revenue per unit. Products sold in one of the
    years only are new or dropped. The rest is the effect of prices and discounts.
    Years without sales in the category, or after such a year, have no row.

    Every product's year is counted once as itself and once as the year before the
    next, so comparing years takes no join.
    """
    t = as_tables(source, data_dir)
    dated = t.orders(where=F.col("order_date").isNotNull()).select("order_id", F.year("order_date").alias("order_year"))
    sold = (t.lines().join(dated, "order_id").groupBy("product_id", "order_year")
            .agg(F.sum(F.col("quantity").cast("long")).alias("units"), F.sum(net()).alias("net")))
    none, nothing = F.lit(None).cast("long"), F.lit(None).cast("decimal(38,4)")
    amount = F.col("net").cast("decimal(38,4)")
    years = (sold.select("product_id", "order_year", F.col("units"), amount.alias("net"), none.alias("old_units"), nothing.alias("old_net"))
             .unionAll(sold.select("product_id", F.col("order_year") + 1, none, nothing, "units", amount))
             .groupBy("product_id", "order_year")
             .agg(*[F.sum(c).alias(c) for c in ("units", "net", "old_units", "old_net")]))
    now, before = F.coalesce("units", F.lit(0)), F.coalesce("old_units", F.lit(0))
    change = F.coalesce("net", F.lit(0)) - F.coalesce("old_net", F.lit(0))
    volume = F.when((now > 0) & (before > 0), exact_ratio_r2(F.col("old_net") * (now - before), before))
    total = [r2(F.coalesce(F.sum(c), F.lit(0))) for c in
             ("old_net", "net", volume, F.when((now > 0) & (before <= 0), change), F.when(now <= 0, change))]
    names = ["prev_revenue", "revenue", "volume_effect", "new_products", "dropped_products"]
    return (years.join(t.products().select("product_id", "category_id"), "product_id")
            .join(t.categories().select("category_id", "category_name"), "category_id")
            .groupBy("category_id", "category_name", "order_year")
            .agg(*[value.alias(name) for value, name in zip(total, names)], F.count("net").alias("sold"), F.count("old_net").alias("sold_before"))
            .where("sold > 0 AND sold_before > 0")
            .select("category_id", "category_name", F.col("order_year").cast("int"), "prev_revenue", "revenue", "volume_effect",
                    (F.col("revenue") - F.col("prev_revenue") - F.col("volume_effect") - F.col("new_products")
                     - F.col("dropped_products")).cast("decimal(38,2)").alias("price_effect"), "new_products", "dropped_products"))


REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH {LINES_CTE},
o AS (SELECT DISTINCT order_id, CAST(year(order_date) AS INTEGER) AS y FROM order_headers WHERE order_date IS NOT NULL),
s AS (SELECT category_id, product_id, y, CAST(sum(quantity) AS BIGINT) AS u, sum({net_sql("l.")}) AS n
      FROM l JOIN o USING (order_id) JOIN products p USING (product_id) JOIN categories c USING (category_id) GROUP BY ALL),
b AS (SELECT category_id, y FROM s INTERSECT SELECT category_id, y + 1 FROM s),
p AS (SELECT category_id, product_id, y, coalesce(a.u, 0) AS u, coalesce(a.n, 0) AS n, coalesce(z.u, 0) AS v, coalesce(z.n, 0) AS m
      FROM s a FULL JOIN (SELECT category_id, product_id, y + 1 AS y, u, n FROM s) z USING (category_id, product_id, y)),
e AS (SELECT category_id, y, {r2_sql("sum(m)")} AS pr, {r2_sql("sum(n)")} AS r,
             CAST(coalesce(sum(CASE WHEN u > 0 AND v > 0 THEN {mean4_sql("(m * (u - v))", "v")} END), 0) AS DECIMAL(38,2)) AS ve,
             {r2_sql("coalesce(sum(n - m) FILTER (u > 0 AND v <= 0), 0)")} AS np,
             {r2_sql("coalesce(sum(n - m) FILTER (u <= 0), 0)")} AS dp
      FROM p JOIN b USING (category_id, y) GROUP BY category_id, y)
SELECT category_id, category_name, y AS order_year, pr AS prev_revenue, r AS revenue, ve AS volume_effect,
       CAST(r - pr - ve - np - dp AS DECIMAL(38,2)) AS price_effect, np AS new_products, dp AS dropped_products
FROM e JOIN categories USING (category_id)
"""
