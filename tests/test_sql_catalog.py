"""SQL callers get the same answers as the DataFrame jobs: views, and table
functions applied under LATERAL to whole tables of keys."""

import datetime as dt

import pytest

from fixtures import sf_dir
from oracle import rows_equal
from ordersight.operators import lookups, records
from ordersight.plans.sql_catalog import register_catalog
from ordersight.sources.tables import Tables


@pytest.fixture(scope="module")
def shop(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    register_catalog(t)
    return t


def _same(spark, sql, df):
    ok, msg = rows_equal([tuple(r) for r in spark.sql(sql).collect()], [tuple(r) for r in df.collect()])
    assert ok, msg


def test_order_total_over_every_order(spark, shop):
    _same(spark, "SELECT t.* FROM (SELECT DISTINCT order_id FROM order_headers) w, LATERAL order_total(w.order_id) t",
          lookups.order_total(shop))


def test_customer_order_history_over_every_customer(spark, shop):
    _same(spark, "SELECT t.* FROM customers w, LATERAL customer_order_history(w.customer_id) t",
          lookups.customer_order_history(shop))


def test_product_price_band_over_every_name(spark, shop):
    _same(spark, "SELECT t.* FROM (SELECT DISTINCT product_name FROM products) w, "
                 "LATERAL product_price_band(w.product_name) t",
          lookups.product_price_band(shop))


def test_customer_status_over_every_customer(spark, shop):
    _same(spark, "SELECT t.* FROM customers w, LATERAL customer_status(w.customer_id) t",
          lookups.customer_status(shop))


def test_product_stock_over_known_products(spark, shop):
    keys = shop.products().select("product_id")
    _same(spark, "SELECT t.* FROM products w, LATERAL product_stock(w.product_id) t",
          lookups.product_stock(shop, keys=keys))


def test_orders_on_date_keeps_empty_dates(spark, shop):
    sql = ("SELECT w.d AS order_date, coalesce(t.order_count, 0) AS order_count "
           "FROM (SELECT explode(sequence(DATE'2019-01-01', DATE'2024-12-31')) AS d) w "
           "LEFT JOIN LATERAL orders_on_date(w.d) t ON true")
    _same(spark, sql, lookups.orders_on_date(shop, start=dt.date(2019, 1, 1), end=dt.date(2024, 12, 31)))


def test_customer_total_spend_over_register(spark, shop):
    _same(spark, "SELECT t.* FROM customers_crud w, LATERAL customer_total_spend(w.customer_id) t",
          records.customer_total_spend(shop))


def test_register_views(spark, shop):
    _same(spark, "SELECT * FROM orders_with_customer_names", records.orders_with_customer_names(shop))
    _same(spark, "SELECT * FROM customers_without_orders", records.customers_without_orders(shop))
    assert spark.sql("SELECT count(*) FROM order_lines").first()[0] == shop.lines().count()


def test_functions_answer_unknown_keys(spark):
    register_catalog(spark, sf_dir("sf0.001"))
    assert spark.sql("SELECT * FROM product_stock(-5)").collect()[0].units_in_stock is None
    assert spark.sql("SELECT * FROM order_total(-5)").collect()[0].total_amount is None
    assert spark.sql("SELECT * FROM orders_on_date(DATE'1990-01-01')").collect()[0].order_count == 0
    assert spark.sql("SELECT * FROM customer_status('nobody')").collect()[0].status == "inactive"


def test_functions_without_keys(spark, shop):
    register_catalog(shop)
    _same(spark, "SELECT * FROM customer_order_share()", lookups.customer_order_share(shop))
    _same(spark, "SELECT * FROM orders_above_average()", lookups.orders_above_average(shop))
    _same(spark, "SELECT * FROM list_customers()", records.list_customers(shop))


def test_single_values_for_known_and_unknown_keys(spark, shop):
    register_catalog(shop)
    _same(spark, "SELECT order_id, total_of_order(order_id) FROM order_list", lookups.order_total(shop))
    _same(spark, "SELECT customer_id, status_of_customer(customer_id) FROM customers", lookups.customer_status(shop))
    row = spark.sql("SELECT total_of_order(-5), status_of_customer('nobody'), stock_of_product(-5), "
                    "orders_of_date(DATE'1990-01-01')").first()
    assert tuple(row) == (None, "inactive", None, 0)
