"""Forecasts learned from the order history.

* ``shipping_delay_forecast``: days from order to shipment. The delay is
  learned as the conditional median per shipper (the constant that minimizes
  absolute error within each group), computed with a distributed quantile
  aggregate over the training orders.
* ``monthly_revenue_forecast``: next months of net revenue per category from
  a trend-plus-month-of-year least-squares fit, in which a month counts half as
  much as the one a year after it. The fact rows are aggregated to one value per
  category and month in Spark; only those short monthly series reach pandas,
  one category per task. ``revenue_forecast_error`` judges it on months held back.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.measures import days_between, net
from ordersight.sources.tables import as_tables


def shipping_delay_model(orders: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Per ship_via (null is its own group): the median shipping delay in days."""
    labelled = orders.where(F.col("shipped_date").isNotNull() & F.col("order_date").isNotNull())
    return (labelled.groupBy("ship_via")
            .agg(F.percentile_approx(days_between("shipped_date", "order_date"), 0.5, accuracy)
                 .cast("double").alias("predicted_days")))


def shipping_delay_forecast(source, data_dir=None, split=dt.date(2024, 7, 1)) -> DataFrame:
    """Predicted delay for every shipped order dated from ``split`` on, learned
    only from orders dated before it."""
    t = as_tables(source, data_dir)
    train = t.orders(where=F.col("order_date") < F.lit(split))
    model = shipping_delay_model(train)
    fallback = (train.where(F.col("shipped_date").isNotNull())
                .agg(F.percentile_approx(days_between("shipped_date", "order_date"), 0.5, 100000)
                     .cast("double")).scalar())
    test = t.orders(where=(F.col("order_date") >= F.lit(split)) & F.col("shipped_date").isNotNull())
    return (test.select("order_id", "ship_via")
            .join(model, test["ship_via"].eqNullSafe(model["ship_via"]), "left")
            .select("order_id", F.coalesce("predicted_days", fallback).alias("predicted_days")))


HALF_LIFE = 12  # months
FORECAST_SCHEMA = ("category_id bigint, forecast_year int, forecast_month int, "
                   "forecast_revenue double, method string")


def _fit_and_forecast(horizon: int, last: int):
    """Forecast of one category for the months after ``last``, from a level, a trend and months of the year.

    From a category's first sale on, months without sales count as 0.
    A slight penalty on trend and months settles what a short history leaves
    open in favour of small effects, so one model serves any length.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        history = pdf.set_index("t")["revenue"].reindex(range(pdf["t"].min(), last + 1), fill_value=0.0)
        t, y = history.index.to_numpy(dtype=float), history.to_numpy(dtype=float)
        weight = 0.5 ** ((last - t) / HALF_LIFE)
        future = np.arange(last + 1, last + 1 + horizon, dtype=float)

        def design(ts):
            return np.column_stack([np.ones_like(ts), (ts - last) / 12, np.eye(12)[ts.astype(int) % 12]])

        x = design(t)
        penalty = np.diag([0.0] + [1e-7] * 13)
        pred = design(future) @ np.linalg.solve((x.T * weight) @ x + penalty, (x.T * weight) @ y)
        return pd.DataFrame({"category_id": int(pdf["category_id"].iloc[0]), "forecast_year": (future // 12).astype(int),
                             "forecast_month": (future % 12).astype(int) + 1,
                             "forecast_revenue": np.clip(pred, 0, None), "method": "trend_plus_month"})
    return run


def monthly_category_revenue(t) -> DataFrame:
    """Net revenue per category and calendar month (exact sums)."""
    months = t.orders().where(F.col("order_date").isNotNull()).select(
        "order_id", F.year("order_date").alias("y"), F.month("order_date").alias("m"))
    per_product = t.lines().join(months, "order_id").groupBy("product_id", "y", "m").agg(F.sum(net()).alias("s"))
    return (per_product.join(t.products().select("product_id", "category_id"), "product_id")
            .where(F.col("category_id").isNotNull())
            .groupBy("category_id", "y", "m").agg(F.sum("s").alias("revenue")))


def _series(t) -> DataFrame:
    """(category_id, t, revenue), t counting months."""
    return monthly_category_revenue(t).select(
        "category_id", (F.col("y") * 12 + F.col("m") - 1).alias("t"), F.col("revenue").cast("double"))


def _last_month(t) -> int:
    """The last month with orders, so that every category is forecast for the same months."""
    return t.raw("order_headers").agg(F.max(F.year("order_date") * 12 + F.month("order_date") - 1)).first()[0] or 0


def revenue_forecast_error(source, data_dir=None, horizon: int = 6) -> DataFrame:
    """How far forecasts of the last ``horizon`` months were off, had they been made before them.

    Per category: the mean absolute error of the forecast, and that of repeating
    the same months of the year before.
    """
    t = as_tables(source, data_dir)
    series, last = _series(t).checkpoint(), _last_month(t)
    made = (series.where(F.col("t") <= last - horizon).groupBy("category_id")
            .applyInPandas(_fit_and_forecast(horizon, last - horizon), FORECAST_SCHEMA)
            .select("category_id", (F.col("forecast_year") * 12 + F.col("forecast_month") - 1).alias("t"), "forecast_revenue"))
    before = series.select("category_id", (F.col("t") + 12).alias("t"), F.col("revenue").alias("before"))
    actual, repeated = F.coalesce("revenue", F.lit(0.0)), F.coalesce("before", F.lit(0.0))
    return (made.join(series, ["category_id", "t"], "left").join(before, ["category_id", "t"], "left")
            .groupBy("category_id").agg(F.avg(F.abs(F.col("forecast_revenue") - actual)).alias("mean_absolute_error"),
                                        F.avg(F.abs(repeated - actual)).alias("error_of_repeating_last_year")))


def monthly_revenue_forecast(source, data_dir=None, horizon: int = 6) -> DataFrame:
    """Forecast net revenue per category for the ``horizon`` months after the data ends."""
    t = as_tables(source, data_dir)
    forecast = _series(t).groupBy("category_id").applyInPandas(_fit_and_forecast(horizon, _last_month(t)), FORECAST_SCHEMA)
    categories = t.categories().select("category_id", "category_name")
    return (forecast.join(categories, "category_id", "left")
            .select("category_id", "category_name", "forecast_year", "forecast_month",
                    F.round("forecast_revenue", 2).cast("decimal(38,2)").alias("forecast_revenue"), "method"))
