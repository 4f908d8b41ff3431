"""Lookups by key answer like the whole-table jobs, and look only at the stored rows they need."""

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import D, header, sf_dir, tables
from ordersight.operators import integrity, lookups, reports
from ordersight.plans import etl
from ordersight.sources.tables import Tables

JOBS = {lookups.order_total: "order_id", lookups.customer_order_history: "customer_id",
        lookups.customer_status: "customer_id", lookups.orders_on_date: "order_date"}


@pytest.fixture(scope="module")
def shop(spark):
    return Tables(spark, sf_dir("odd"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_keys_as_values_and_as_a_table(spark, shop, job):
    key = JOBS[job]
    everything = job(shop).cache()
    wanted = [r[0] for r in everything.select(key).distinct().orderBy(key).limit(40).collect()][::3]
    expected = rows(everything.where(everything[key].isin(wanted)))
    assert expected and rows(job(shop, keys=wanted)) == expected
    frame = spark.createDataFrame([(k,) for k in wanted], everything.select(key).schema)
    assert rows(job(shop, keys=frame)) == expected
    assert rows(job(shop, keys=wanted[0])) == rows(everything.where(everything[key] == wanted[0]))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_reach_the_scan(shop):
    assert "In(order_id, [" in plan(lookups.order_total(shop, keys=[10, 11]))
    assert "order_date" in plan(lookups.orders_on_date(shop, keys=dt.date(2024, 5, 1))).split("PushedFilters: [")[1].split("]")[0]
    # Without the key filter, every header would be shuffled before the join.
    shuffles = plan(lookups.customer_status(shop, keys="ABCDEF")).split("Exchange")
    assert "ABCDEF" in shuffles[-1]


def test_old_orders_are_not_shuffled_by_the_range_join(shop):
    text = plan(reports.last_week_orders_range_join(shop))
    assert text.index("REPARTITION_BY_COL") < text.index("BroadcastNestedLoopJoin")


def test_one_shuffle_of_whole_rows_when_loading(shop):
    judged = plan(etl.judge_table(shop, "crud_requests"))
    assert judged.count("Exchange hashpartitioning") == 2  # the rows, once for either side of the join; the second is reused


def test_numbers_beyond_their_declared_type(spark):
    # Made-up rows at and beyond both limits of each type.
    shop = tables(spark, order_headers=[header(i, "A", None, D(2024, 1, 1)) for i in (32767, 32768, 32768, -32768, -32769)],
                  orders_crud=[(2 ** 31, None, None, Decimal("99999999.99")), (-2 ** 31, None, None, None)])
    got = {(r.table_name, r.column_name): r.out_of_range_rows for r in integrity.check_numeric_domains(shop).collect()}
    assert len(got) == 22
    assert {k: n for k, n in got.items() if n} == {("order_headers", "order_id"): 3, ("orders_crud", "order_id"): 1}
    values = spark.sql("SELECT explode(array('99999999.994', '99999999.995', '-99999999.995', '-99999999.99')) v")
    assert [r[0] for r in values.select(integrity.out_of_range(values.v, "numeric(10,2)")).collect()] == [False, True, True, False]
