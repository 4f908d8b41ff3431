"""Expected future revenue per customer.

A customer's value for the next year is the product of two estimates: how many
orders to expect in it, and what an order of theirs is worth.

* Frequency: the mean number of orders a year, in which a year counts
  ``YEAR_WEIGHT`` times as much as the one after it, so that it follows habits.
* Order value: the mean net total of the customer's orders, drawn towards the
  mean of all customers as if ``PRIOR_ORDERS`` more orders had been of that value.
  Few orders say little about a customer.

One factor scales all estimates. It is learned on the last year before the
forecast, from estimates made with the years before that: the one with the
smallest absolute error. It accounts for growth and for the skew of revenue.
Both constants were chosen in the same way, on that year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import mean_r2, order_totals, r2
from ordersight.plans.writes import write_table
from ordersight.session import scratch_dir
from ordersight.sources.tables import as_tables

YEAR_WEIGHT = 0.8
PRIOR_ORDERS = 10
FACTORS = [n / 50 for n in range(101)]  # scales that are tried, 0 to 2


def customer_years(t) -> DataFrame:
    """(customer_id, year, orders, valued, total, net_sum) of every known customer's dated orders.

    ``valued`` counts the orders with lines, ``total`` sums their rounded values.
    """
    orders = (t.orders(where=F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
              .select("order_id", "customer_id", F.year("order_date").alias("year")))
    return (orders.join(order_totals(t.lines()), "order_id", "left")
            .groupBy("customer_id", "year")
            .agg(F.count(F.lit(1)).alias("orders"), F.count("net_sum").alias("valued"),
                 F.sum(r2("net_sum")).alias("total"), F.sum("net_sum").alias("net_sum"))
            .join(t.customers().select("customer_id"), "customer_id", "left_semi"))


def _estimates(years: DataFrame, before: int) -> DataFrame:
    """(customer_id, past_orders, valued, total, last_net, estimate) from the years before ``before``."""
    first = years.agg(F.min("year")).first()[0] or before
    weight = F.pow(F.lit(YEAR_WEIGHT), F.lit(before - 1) - F.col("year"))
    all_weights = sum(YEAR_WEIGHT ** (before - 1 - y) for y in range(first, before)) or 1.0
    past = (years.where(F.col("year") < before).groupBy("customer_id")
            .agg(F.sum("orders").alias("past_orders"), F.sum("valued").alias("valued"), F.sum("total").alias("total"),
                 F.sum(F.when(F.col("year") == before - 1, F.col("net_sum"))).alias("last_net"),
                 (F.sum(weight * F.col("orders")) / all_weights).alias("frequency")))
    valued, total = past.agg(F.sum("valued"), F.sum("total")).first()
    prior = float(total) / valued if valued else 0.0
    worth = ((F.coalesce(F.col("total").cast("double"), F.lit(0.0)) + PRIOR_ORDERS * prior)
             / (F.col("valued") + PRIOR_ORDERS))
    return past.withColumn("estimate", F.greatest(F.col("frequency") * worth, F.lit(0.0))).drop("frequency")


def _with_revenue(estimates: DataFrame, years: DataFrame, year: int) -> DataFrame:
    actual = years.where(F.col("year") == year).select("customer_id", F.col("net_sum").alias("actual"))
    return estimates.join(actual, "customer_id", "left").withColumn("actual", F.coalesce("actual", F.lit(0)))


def _best_factor(estimates: DataFrame) -> float:
    """The scale of ``estimate`` with the smallest absolute error against ``actual``; 1 without customers."""
    errors = estimates.agg(*[F.sum(F.abs(F.col("estimate") * f - F.col("actual").cast("double"))) for f in FACTORS]).first()
    return 1.0 if errors[0] is None else min(zip(errors, FACTORS))[1]


def customer_lifetime_value(source, data_dir=None, output_dir: str | None = None) -> DataFrame:
    """Expected net revenue of the latest year per customer who ordered before it, beside the actual one.

    Nothing of the latest year is learned from. Writes ``<output_dir>/customer_values``, and
    ``<output_dir>/errors``: the mean absolute error of ``expected_revenue`` and that of
    repeating each customer's revenue of the year before.
    """
    t = as_tables(source, data_dir)
    root = output_dir or scratch_dir(t.spark, "customer-values")
    latest = t.raw("order_headers").agg(F.max(F.year("order_date"))).first()[0] or 0
    years = write_table(customer_years(t), f"{root}/customer_years")
    factor = _best_factor(_with_revenue(_estimates(years, latest - 1), years, latest - 1))
    forecast = _with_revenue(_estimates(years, latest), years, latest).select(
        "customer_id", "past_orders", mean_r2("total", "valued").alias("avg_order_value"),
        r2("actual").alias("actual_revenue"), (F.col("estimate") * factor).alias("expected_revenue"),
        F.coalesce("last_net", F.lit(0)).alias("last_net"))
    values = write_table(forecast, f"{root}/customer_values")

    def error(prediction: str) -> F.Column:
        return F.avg(F.abs(F.col(prediction).cast("double") - F.col("actual_revenue").cast("double")))

    write_table(values.agg(F.lit(latest).alias("year"), F.count(F.lit(1)).alias("customers"),
                           error("expected_revenue").alias("mean_absolute_error"),
                           error("last_net").alias("error_of_repeating_last_year")), f"{root}/errors")
    return values.drop("last_net")
