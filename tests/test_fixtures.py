"""Boundaries, nulls, ties, namesakes and errors on hand-built rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import D, customer, employee, header, line, product, tables
from ordersight.operators import hierarchy, integrity, lookups, records, reports, updates


@pytest.fixture(scope="module")
def shop(spark):
    return tables(
        spark,
        order_headers=[
            header(1, "AAAAAA  ", 1, D(2024, 12, 31), shipped=D(2025, 1, 2), required=D(2025, 1, 5)),
            header(2, "AAAAAA", 1, D(2024, 12, 24)),
            header(3, "BBBBBB", 2, D(2024, 12, 23), shipped=D(2024, 12, 20)),
            header(4, None, None, D(2024, 6, 30)),
            header(5, "ZZZZZZ", 9, D(2023, 5, 1), ship_region="North"),
            header(6, "CCCCCC", 2, D(2024, 1, 15)),
            header(6, "CCCCCC", 2, D(2024, 1, 15)),
        ],
        order_details=[
            line(1, 10, 499.99, 1), line(2, 10, 500.00, 1), line(3, 11, 2000.00, 1),
            line(4, 11, 2000.01, 1), line(5, 12, 1.005, 1), line(6, 12, 10.0, 3, 0.05),
            line(6, 12, 10.0, 3, 0.05), line(99, 10, 1.0, 1),
        ],
        products=[product(10, "Tea", 1, 9.99), product(11, "Tea", 1, 10.0), product(12, "Jam", 2, 50.0),
                  product(13, "Jam ", 2, 50.01), product(14, "Oil", 2, None, stock=None)],
        categories=[(1, "Drinks", None), (2, "Pantry", "long text"), (3, "Empty", None)],
        customers=[customer("AAAAAA", "Acme"), customer("BBBBBB", "Acme"), customer("CCCCCC", "Bolt"),
                   customer("DDDDDD", "Dune")],
        employees=[employee(1, "Ann", "Lee"), employee(2, "Ann", "Lee", reports_to=1),
                   employee(3, "Bo", "Ray", reports_to=2)],
    )


def test_order_size_bounds_are_medium(shop):
    bands = {r.order_id: (r.total_amount, r.order_size) for r in reports.order_size_bands(shop).collect()}
    assert bands[1] == (Decimal("499.99"), "small")
    assert bands[2] == (Decimal("500.00"), "medium")
    assert bands[3] == (Decimal("2000.00"), "medium")
    assert bands[4] == (Decimal("2000.01"), "large")
    assert 99 not in bands


def test_copies_count_once(shop):
    totals = {r.order_id: r.total_amount for r in lookups.order_total(shop).collect()}
    assert totals[6] == Decimal("28.50")


def test_price_bands_and_null_price(shop):
    got = {(r.product_name, r.unit_price): r.price_category for r in lookups.product_price_band(shop).collect()}
    assert got[("Tea", Decimal("9.99"))] == "cheap"
    assert got[("Tea", Decimal("10.00"))] == "medium"
    assert got[("Jam", Decimal("50.00"))] == "medium"
    assert got[("Jam ", Decimal("50.01"))] == "expensive"
    assert got[("Oil", None)] == "medium"


def test_null_price_ranks_first(shop):
    rows = reports.top_priced_products_per_category(shop, n=1).collect()
    assert {(r.category_name, r.product_name) for r in rows} == {("Drinks", "Tea"), ("Pantry", "Oil")}


def test_namesakes_merge_by_name_but_not_by_id(shop):
    names = {r.company_name: r.count_of_order for r in reports.frequent_customers(shop, more_than=0).collect()}
    assert names == {"Acme": 3, "Bolt": 1}
    share = {r.customer_id: r.percent_of_total for r in lookups.customer_order_share(shop).collect()}
    assert share == {"AAAAAA": Decimal("33.33"), "BBBBBB": Decimal("16.67"), "CCCCCC": Decimal("16.67")}


def test_employee_full_names_merge(shop):
    rows = reports.employee_orders_vs_average(shop).collect()
    assert [(r.full_name, r.count_order_of_employee) for r in rows] == [("Ann Lee", 4)]


def test_last_week_is_eight_days(shop):
    a = sorted(r.order_id for r in reports.last_week_orders(shop).collect())
    b = sorted(r.order_id for r in reports.last_week_orders_range_join(shop).collect())
    assert a == b == [1, 2]


def test_inactive_includes_never_ordered(shop):
    rows = sorted(r.company_name for r in reports.inactive_customers(shop).collect())
    assert rows == ["Bolt", "Dune"]


def test_status_of_unknown_key_is_inactive(shop):
    got = {r.customer_id: r.status for r in lookups.customer_status(shop, keys=["AAAAAA", "NOPE"]).collect()}
    assert got == {"AAAAAA": "active", "NOPE": "inactive"}


def test_single_key_lookups(shop):
    assert lookups.order_total(shop, keys=4).collect()[0].total_amount == Decimal("2000.01")
    assert lookups.order_total(shop, keys=404).collect()[0].total_amount is None
    assert lookups.product_stock(shop, keys=[14, 404]).where("units_in_stock is not null").count() == 0
    counts = {r.order_date: r.order_count for r in lookups.orders_on_date(
        shop, start=D(2024, 12, 23), end=D(2024, 12, 25)).collect()}
    assert counts == {D(2024, 12, 23): 1, D(2024, 12, 24): 1, D(2024, 12, 25): 0}


def test_shipping_lag_counts_early_shipments(spark):
    shop = tables(spark, order_headers=[header(1, "A", 1, D(2024, 1, 10), shipped=D(2024, 1, 7)),
                                        header(2, "A", 1, D(2024, 1, 10), shipped=D(2024, 1, 20)),
                                        header(3, "A", 1, D(2024, 1, 10))],
                  order_details=[line(1, 10, 1.0, 1), line(1, 11, 1.0, 1), line(2, 12, 1.0, 1), line(3, 12, 1.0, 1)],
                  products=[product(10, "a", 1, 1.0, supplier_id=1), product(11, "b", 1, 1.0, supplier_id=1),
                            product(12, "c", 1, 1.0, supplier_id=2)],
                  suppliers=[(1, "S1") + (None,) * 10, (2, "S2") + (None,) * 10])
    rows = reports.supplier_shipping_lag(shop).collect()
    assert [(r.supplier_id, r.avg_shipping_time, r.prev_supplier_time, r.difference) for r in rows] == [
        (2, Decimal("10.00"), None, None), (1, Decimal("-3.00"), Decimal("10.00"), Decimal("-13.00"))]


def test_deduct_stock_guards_untouched_and_null_stock(spark):
    shop = tables(spark, order_headers=[header(1, "A", 1, D(2024, 1, 2)), header(2, "A", 1, D(2024, 1, 1))],
                  order_details=[line(1, 10, 1.0, 30), line(1, 11, 1.0, 5), line(2, 12, 1.0, 1)],
                  products=[product(10, "a", 1, 1.0, stock=22), product(11, "b", 1, 1.0, stock=None),
                            product(12, "c", 1, 1.0, stock=7), product(13, "d", 1, 1.0, stock=None)])
    got = {r.product_id: r.units_in_stock for r in updates.stock_after_orders(shop).collect()}
    assert got == {10: 0, 11: 0, 12: 7, 13: None}


def test_discount_shift_floor_and_no_cap(spark):
    shop = tables(spark, order_headers=[header(1, "A", 1, D(2024, 1, 2)), header(2, "B", 1, D(2024, 1, 2))],
                  order_details=[line(1, 10, 1.0, 1, 0.02), line(1, 11, 1.0, 1, 0.98), line(2, 10, 1.0, 1, 0.1)],
                  customers=[customer("A", "a"), customer("B", "b")])
    got = {(r.order_id, r.product_id): r.discount for r in updates.shifted_discounts(shop, "A", -5).collect()}
    assert got == {(1, 10): Decimal("0.00"), (1, 11): Decimal("0.93"), (2, 10): Decimal("0.10")}
    up = {(r.order_id, r.product_id): r.discount for r in updates.shifted_discounts(shop, "A", 5).collect()}
    assert up[(1, 11)] == Decimal("1.03")


def test_scaling_refuses_overflow(spark):
    shop = tables(spark, orders_crud=[(1, 1, None, Decimal("99999999.00")), (2, 2, None, Decimal("5.00"))])
    with pytest.raises(ValueError):
        updates.scale_customer_orders(shop, percent=30)


def test_integrity_checks_find_planted_violations(spark):
    shop = tables(
        spark,
        order_headers=[header(1, "X  ", 1, D(2024, 1, 2), shipped=D(2024, 1, 1)), header(None, "A", 1, None)],
        order_details=[line(1, 10, 1.0, 0, 1.5), line(1, 10, 1.0, 0, 1.5), line(1, 10, 2.0, 1, 0.0)],
        customers=[customer("A", "n" * 41)], customers_crud=[(1, "x", "a@x", None), (2, "y", "a@x", None),
                                                             (3, "z", None, None), (4, "w", None, None)])
    pk = {r.table_name: r for r in integrity.check_primary_keys(shop).collect()}
    assert (pk["order_details"].repeated_keys, pk["order_details"].surplus_rows,
            pk["order_details"].conflicting_keys) == (1, 2, 1)
    assert pk["order_headers"].null_key_rows == 1
    fk = {(r.child_table, r.child_column): r.orphan_rows for r in integrity.check_foreign_keys(shop).collect()}
    assert fk[("order_headers", "customer_id")] == 1
    assert fk[("order_details", "product_id")] == 3
    cond = {r.rule: r.failing_rows for r in integrity.check_conditions(shop).collect()}
    assert cond == {"amount_not_negative": 0, "shipped_after_ordered": 1, "discount_fraction": 2,
                    "quantity_positive": 2}
    assert [(r.email, r.row_count) for r in integrity.check_unique(shop).collect()] == [("a@x", 2)]
    dom = {(r.table_name, r.column_name): r.too_long_rows for r in integrity.check_domains(shop).collect()}
    assert dom[("customers", "company_name")] == 1


def test_reporting_chain_handles_cycles_and_dangling_managers(spark):
    emps = tables(spark, employees=[employee(1, "a", "b"), employee(2, "a", "b", 1), employee(3, "a", "b", 2),
                                    employee(4, "a", "b", 99), employee(5, "a", "b", 6), employee(6, "a", "b", 5),
                                    employee(7, "a", "b", 6)])
    got = {r.employee_id: (r.top_manager_id, r.depth) for r in hierarchy.employee_reporting_chain(emps).collect()}
    assert got == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (4, 0), 5: (None, None), 6: (None, None),
                   7: (None, None)}
    with pytest.raises(ValueError):
        hierarchy.manager_team_sales(emps)


def test_team_sales_roll_up_whole_subtrees(shop):
    got = {r.employee_id: (r.team_size, r.team_orders) for r in hierarchy.manager_team_sales(shop).collect()}
    assert got == {1: (2, 4), 2: (1, 2), 3: (0, 0)}


def test_text_lookups_take_a_single_key(shop):
    history = lookups.customer_order_history(shop, keys="AAAAAA").collect()
    assert history and {r.customer_id for r in history} == {"AAAAAA"}
    assert lookups.customer_order_history(shop, keys="NOPE").count() == 0
    assert [r.status for r in lookups.customer_status(shop, keys="DDDDDD").collect()] == ["inactive"]
    bands = {(r.product_name, r.price_category) for r in lookups.product_price_band(shop, keys="Tea").collect()}
    assert bands == {("Tea", "cheap"), ("Tea", "medium")}


def test_defaults_fill_omitted_columns_only(spark):
    rows = spark.createDataFrame([(1, None), (2, "x")], "id int, note string")
    got = records.apply_defaults(rows, {"note": F.lit("default"), "flag": F.lit(True)})
    assert sorted(tuple(r) for r in got.collect()) == [(1, None, True), (2, "x", True)]


def test_cascade_delete_keeps_null_references(spark):
    child = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 10)], "order_id int, customer_id int")
    deleted = spark.createDataFrame([(10,), (99,)], "customer_id int")
    got = sorted(r.order_id for r in records.cascade_delete(child, "customer_id", deleted).collect())
    assert got == [2, 3]
