"""Management hierarchy: chain tops and whole-team totals.

``employees.reports_to`` forms trees. Both jobs run in a number of rounds that
grows with the logarithm (chains) or the depth (teams) of the hierarchy, each
round one join over the employee table, with the state checkpointed between
rounds so plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import order_totals, r2
from ordersight.session import checkpoint_root
from ordersight.sources.tables import as_tables


def reporting_chain(employees: DataFrame) -> DataFrame:
    """employee_id, top_manager_id, depth by pointer doubling.

    Every row holds a pointer to the furthest ancestor found so far and the
    steps to it; each round replaces the pointer by the pointer's pointer, so
    after r rounds chains up to 2^r long are resolved. A reports_to that names
    no employee ends the chain there. Rows still unresolved once 2^r exceeds
    the number of employees are on or below a cycle and get nulls.
    """
    spark = employees.sparkSession
    checkpoint_root(spark)
    ids = employees.select("employee_id").distinct()
    parent = (employees.select("employee_id", "reports_to")
              .join(ids.select(F.col("employee_id").alias("reports_to"), F.lit(True).alias("_known")),
                    "reports_to", "left"))
    state = parent.select(
        "employee_id",
        F.when(F.col("_known"), F.col("reports_to")).otherwise(F.col("employee_id")).alias("top"),
        F.when(F.col("_known"), F.lit(1)).otherwise(F.lit(0)).alias("depth"),
        F.col("_known").isNull().alias("root")).checkpoint()
    n = state.count()
    rounds = 0
    while (1 << rounds) <= n + 1:
        if state.where(~F.col("root")).isEmpty():
            break
        nxt = state.select(F.col("employee_id").alias("top"), F.col("top").alias("top2"),
                           F.col("depth").alias("depth2"), F.col("root").alias("root2"))
        state = (state.join(nxt, "top", "left")
                 .select("employee_id",
                         F.when(F.col("root"), F.col("top")).otherwise(F.col("top2")).alias("top"),
                         F.when(F.col("root"), F.col("depth"))
                         .otherwise(F.col("depth") + F.col("depth2")).alias("depth"),
                         (F.col("root") | F.col("root2")).alias("root"))
                 .checkpoint())
        rounds += 1
    return state.select("employee_id",
                        F.when(F.col("root"), F.col("top")).alias("top_manager_id"),
                        F.when(F.col("root"), F.col("depth")).cast("int").alias("depth"))


def employee_reporting_chain(source, data_dir=None) -> DataFrame:
    """For every employee, the top of its management chain and its depth below it."""
    t = as_tables(source, data_dir)
    return reporting_chain(t.employees())


def manager_team_sales(source, data_dir=None) -> DataFrame:
    """Team size, orders and net revenue of every employee's whole team (itself
    plus all direct and indirect reports).

    Totals are rolled up level by level from the deepest employees to the tops:
    each round adds one level's subtree totals to their managers, so the work is
    linear in the number of employees and no (manager, report) pairs are listed.
    Fails if reporting lines form a cycle.
    """
    t = as_tables(source, data_dir)
    chain = reporting_chain(t.employees()).checkpoint()
    if not chain.where(F.col("depth").isNull()).isEmpty():
        raise ValueError("reporting lines form a cycle")
    totals = order_totals(t.lines()).select("order_id", "net_sum")
    own = (t.orders().where(F.col("employee_id").isNotNull()).select("order_id", "employee_id")
           .join(totals, "order_id", "left")
           .groupBy("employee_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("net_sum").alias("net")))
    ids = t.employees().select("employee_id").distinct()
    managers = (t.employees().select("employee_id", "reports_to")
                .join(ids.select(F.col("employee_id").alias("reports_to")), "reports_to", "left_semi"))
    base = (chain.select("employee_id", "depth")
            .join(managers, "employee_id", "left")
            .join(own, "employee_id", "left")
            .select("employee_id", "depth", "reports_to",
                    F.lit(0).cast("bigint").alias("team_size"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("team_orders"),
                    F.coalesce("net", F.lit(0)).cast("decimal(38,4)").alias("team_net"))
            .checkpoint())
    max_depth = base.agg(F.max("depth")).first()[0] or 0
    carry = None
    levels = []
    for d in range(max_depth, -1, -1):
        level = base.where(F.col("depth") == d)
        if carry is not None:
            level = (level.join(carry, "employee_id", "left")
                     .select("employee_id", "depth", "reports_to",
                             (F.col("team_size") + F.coalesce("c_size", F.lit(0))).alias("team_size"),
                             (F.col("team_orders") + F.coalesce("c_orders", F.lit(0))).alias("team_orders"),
                             (F.col("team_net") + F.coalesce("c_net", F.lit(0))).cast("decimal(38,4)")
                             .alias("team_net")))
        level = level.checkpoint()
        levels.append(level)
        carry = (level.where(F.col("reports_to").isNotNull())
                 .groupBy(F.col("reports_to").alias("employee_id"))
                 .agg((F.sum("team_size") + F.count(F.lit(1))).alias("c_size"),
                      F.sum("team_orders").alias("c_orders"), F.sum("team_net").alias("c_net")))
    result = levels[0]
    for level in levels[1:]:
        result = result.unionByName(level)
    return result.select("employee_id", F.col("team_size").cast("bigint"), F.col("team_orders").cast("bigint"),
                         r2("team_net").alias("team_net_revenue"))


EMPLOYEE_REPORTING_CHAIN_SQL = """
WITH RECURSIVE e AS (
  SELECT employee_id,
         CASE WHEN reports_to IN (SELECT employee_id FROM employees) THEN reports_to END AS parent
  FROM employees),
walk(employee_id, cur, depth) AS (
  SELECT employee_id, employee_id, 0 FROM e
  UNION ALL
  SELECT w.employee_id, e.parent, w.depth + 1 FROM walk w JOIN e ON e.employee_id = w.cur
  WHERE e.parent IS NOT NULL AND w.depth <= (SELECT count(*) FROM employees)),
last AS (SELECT employee_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY employee_id)
SELECT l.employee_id, CASE WHEN e.parent IS NULL THEN l.cur END AS top_manager_id,
       CAST(CASE WHEN e.parent IS NULL THEN l.depth END AS INTEGER) AS depth
FROM last l JOIN e ON e.employee_id = l.cur
"""

MANAGER_TEAM_SALES_SQL = """
WITH RECURSIVE e AS (
  SELECT employee_id,
         CASE WHEN reports_to IN (SELECT employee_id FROM employees) THEN reports_to END AS parent
  FROM employees),
up(member, anc) AS (
  SELECT employee_id, employee_id FROM e
  UNION ALL
  SELECT u.member, e.parent FROM up u JOIN e ON e.employee_id = u.anc WHERE e.parent IS NOT NULL),
l AS (SELECT DISTINCT * FROM order_details),
o AS (SELECT DISTINCT * FROM order_headers),
t AS (SELECT order_id, sum(CAST(unit_price AS DECIMAL(12,2)) * quantity
                           * (1 - CAST(discount AS DECIMAL(4,2)))) AS s FROM l GROUP BY order_id),
own AS (SELECT o.employee_id, count(*) AS n, sum(t.s) AS s
        FROM o LEFT JOIN t ON t.order_id = o.order_id WHERE o.employee_id IS NOT NULL GROUP BY o.employee_id)
SELECT a.anc AS employee_id, count(*) - 1 AS team_size, CAST(coalesce(sum(own.n), 0) AS BIGINT) AS team_orders,
       CAST(round(coalesce(sum(own.s), 0), 2) AS DECIMAL(38,2)) AS team_net_revenue
FROM up a LEFT JOIN own ON own.employee_id = a.member
GROUP BY a.anc
"""
