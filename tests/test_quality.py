"""Approximate and learned outputs against their error bounds, checked by brute
force in DuckDB over the same files."""

import datetime as dt
import math

import pytest

from fixtures import D, header, line, product, sf_dir, tables
from oracle import duck
from ordersight.operators import forecast, sketches

SCALES = ["sf0.01", "odd"]

TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_details),
     o AS (SELECT DISTINCT * FROM order_headers),
     t AS (SELECT order_id,
                  round(sum(CAST(unit_price AS DECIMAL(12,2)) * quantity
                            * (1 - CAST(discount AS DECIMAL(4,2)))), 2) AS total
           FROM l GROUP BY order_id)
SELECT CAST(year(o.order_date) AS INTEGER) AS y, CAST(month(o.order_date) AS INTEGER) AS m,
       list(t.total ORDER BY t.total) AS totals
FROM t JOIN o USING (order_id) WHERE o.order_date IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_customers_within_five_percent(spark, scale):
    folder = sf_dir(scale)
    exact = {(y, m): (c, n) for y, m, c, n in duck(folder).execute("""
        SELECT CAST(year(order_date) AS INTEGER), CAST(month(order_date) AS INTEGER),
               count(DISTINCT rtrim(customer_id)), count(DISTINCT order_id)
        FROM order_headers WHERE order_date IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = {(r.order_year, r.order_month): (r.customers, r.orders)
           for r in sketches.approx_distinct_customers_by_month(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for key, (c, n) in exact.items():
        assert abs(got[key][0] - c) <= 0.05 * c, (key, got[key], c)
        assert got[key][1] == n


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_are_totals_within_rank_bound(spark, scale):
    folder = sf_dir(scale)
    exact = {(y, m): totals for y, m, totals in duck(folder).execute(TOTALS_SQL).fetchall()}
    got = sketches.approx_order_value_quantiles(spark, folder).collect()
    assert {(r.order_year, r.order_month) for r in got} == exact.keys()
    for r in got:
        totals = exact[(r.order_year, r.order_month)]
        n = len(totals)
        assert r.orders == n
        for value, q in ((r.median, 0.5), (r.p90, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(totals) if v == value]
            assert ranks, (value, "is not an order total")
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_complete_and_close(spark, scale):
    folder = sf_dir(scale)
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM order_details)").fetchone()[0]
    exact = dict(con.execute("SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_details) "
                         "GROUP BY product_id").fetchall())
    got = {r.product_id: r.estimated_lines for r in sketches.approx_top_products_by_lines(spark, folder).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= got.keys()
    for p, est in got.items():
        assert exact[p] >= 0.009 * n
        assert abs(est - exact[p]) <= 0.001 * n


def _baseline_mae(folder: str) -> float:
    """MAE of predicting each test order's shipper's mean training delay."""
    return duck(folder).execute("""
        WITH o AS (SELECT DISTINCT * FROM order_headers),
             lab AS (SELECT order_id, ship_via, order_date, date_diff('day', order_date, shipped_date) AS d
                     FROM o WHERE shipped_date IS NOT NULL AND order_date IS NOT NULL),
             train AS (SELECT * FROM lab WHERE order_date < DATE '2024-07-01'),
             per AS (SELECT ship_via, avg(d) AS p FROM train GROUP BY ship_via),
             test AS (SELECT * FROM lab WHERE order_date >= DATE '2024-07-01')
        SELECT avg(abs(test.d - coalesce(per.p, (SELECT avg(d) FROM train))))
        FROM test LEFT JOIN per ON test.ship_via IS NOT DISTINCT FROM per.ship_via""").fetchone()[0]


@pytest.mark.parametrize("scale", SCALES)
def test_shipping_delay_forecast_beats_shipper_mean(spark, scale):
    folder = sf_dir(scale)
    pred = forecast.shipping_delay_forecast(spark, folder)
    assert pred.columns == ["order_id", "predicted_days"]
    con = duck(folder)
    con.register("pred", pred.toPandas())
    mae, n, keys = con.execute("""
        WITH o AS (SELECT DISTINCT * FROM order_headers),
             test AS (SELECT order_id, date_diff('day', order_date, shipped_date) AS d FROM o
                      WHERE shipped_date IS NOT NULL AND order_date >= DATE '2024-07-01')
        SELECT avg(abs(test.d - pred.predicted_days)), count(*), count(DISTINCT pred.order_id)
        FROM test JOIN pred USING (order_id)""").fetchone()
    expected_rows = con.execute("""SELECT count(DISTINCT order_id) FROM order_headers
                               WHERE shipped_date IS NOT NULL AND order_date >= DATE '2024-07-01'""").fetchone()[0]
    assert n == keys == expected_rows == pred.count()
    assert mae <= _baseline_mae(folder) + 1e-9


def test_revenue_forecast_recovers_trend_and_season(spark):
    # Made-up history: one product whose monthly revenue is 1000 + 10 * month
    # index, plus 200 in every December, over three years.
    headers, lines = [], []
    for k in range(36):
        year, month = 2021 + k // 12, k % 12 + 1
        headers.append(header(k + 1, "C", 1, D(year, month, 15)))
        lines.append(line(k + 1, 1, 1000.0 + 10 * k + (200 if month == 12 else 0), 1))
    shop = tables(spark, order_headers=headers, order_details=lines,
                  products=[product(1, "widget", 7, 1.0)], categories=[(7, "tools", None)])
    got = forecast.monthly_revenue_forecast(shop, horizon=13).orderBy("forecast_year", "forecast_month").collect()
    assert len(got) == 13
    assert (got[0].forecast_year, got[0].forecast_month) == (2024, 1)
    assert all(r.category_name == "tools" and r.method == "trend_plus_month" for r in got)
    for i, r in enumerate(got):
        k = 36 + i
        expected = 1000 + 10 * k + (200 if r.forecast_month == 12 else 0)
        assert float(r.forecast_revenue) == pytest.approx(expected, abs=0.01)


def test_revenue_forecast_of_short_and_stopped_histories(spark):
    # Made-up history: category 7 rises for five months; category 8 sold once, in the first of them.
    shop = tables(spark,
                  order_headers=[header(i + 1, "C", 1, D(2024, i + 1, 1)) for i in range(5)],
                  order_details=[line(i + 1, 1, 100.0 * (i + 1), 1) for i in range(5)] + [line(1, 2, 50.0, 1)],
                  products=[product(1, "widget", 7, 1.0), product(2, "gadget", 8, 1.0)],
                  categories=[(7, "tools", None), (8, "toys", None)])
    got = forecast.monthly_revenue_forecast(shop, horizon=2).collect()
    assert sorted((r.category_id, r.forecast_year, r.forecast_month) for r in got) == \
        [(7, 2024, 6), (7, 2024, 7), (8, 2024, 6), (8, 2024, 7)]
    assert all(300 <= r.forecast_revenue <= 800 for r in got if r.category_id == 7)
    # Four months without sales weigh more than the one sale before them.
    assert all(float(r.forecast_revenue) < 10 for r in got if r.category_id == 8)


@pytest.mark.parametrize("scale", SCALES)
def test_revenue_forecast_beats_repeating_last_year(spark, scale):
    errors = forecast.revenue_forecast_error(spark, sf_dir(scale)).collect()
    assert len(errors) > 3
    assert sum(r.mean_absolute_error for r in errors) < sum(r.error_of_repeating_last_year for r in errors)


def test_revenue_forecast_one_row_per_category_and_month(spark):
    folder = sf_dir("sf0.01")
    got = forecast.monthly_revenue_forecast(spark, folder)
    last = duck(folder).execute("SELECT max(order_date) FROM order_headers").fetchone()[0]
    cats = duck(folder).execute("""SELECT count(DISTINCT p.category_id) FROM (SELECT DISTINCT * FROM order_details) l
                               JOIN products p USING (product_id) JOIN order_headers o USING (order_id)
                               WHERE p.category_id IS NOT NULL AND o.order_date IS NOT NULL""").fetchone()[0]
    rows = got.collect()
    assert len(rows) == cats * 6
    assert len({(r.category_id, r.forecast_year, r.forecast_month) for r in rows}) == len(rows)
    first = min((r.forecast_year, r.forecast_month) for r in rows)
    assert dt.date(first[0], first[1], 1) > last
    assert all(r.forecast_revenue is not None and r.forecast_revenue >= 0 for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_request_latency_within_rank_bound(spark, scale):
    folder = sf_dir(scale)
    exact = {h: (n, sorted(d)) for h, n, d in duck(folder).execute("""
        WITH r AS (SELECT DISTINCT * FROM crud_requests)
        SELECT date_trunc('hour', received_at), count(*), list(date_diff('second', requested_at, received_at))
        FROM r GROUP BY 1""").fetchall()}
    got = sketches.request_latency_hourly(spark, folder).collect()
    assert {r.arrival_hour for r in got} == exact.keys()
    for r in got:
        n, delays = exact[r.arrival_hour]
        assert (r.requests, r.max_delay_s) == (n, delays[-1])
        for value, q in ((r.median_delay_s, 0.5), (r.p90_delay_s, 0.9)):
            ranks = [i + 1 for i, v in enumerate(delays) if v == value]
            assert ranks, (value, "is not a delay")
            assert min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
