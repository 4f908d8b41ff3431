"""Relations that must hold between jobs, and the shape of every plan."""

import importlib
import tempfile

import pytest

from fixtures import sf_dir
from ordersight.operators import integrity, records, reports, scorecards, updates
from ordersight.sources.tables import Tables


@pytest.fixture(scope="module")
def shop(spark):
    return Tables(spark, sf_dir("sf0.01"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_last_week_two_ways_agree(shop):
    assert _rows(reports.last_week_orders(shop)) == _rows(reports.last_week_orders_range_join(shop))


@pytest.mark.parametrize("job,table,key", [
    (updates.reprice_category, "products", ["product_id"]),
    (updates.deduct_stock, "products", ["product_id"]),
    (updates.markdown_slow_products, "products", ["product_id"]),
    (updates.shift_customer_discount, "order_details", ["order_id", "product_id"]),
    (updates.reward_big_spenders, "order_details", ["order_id", "product_id"]),
    (updates.scale_customer_orders, "orders_crud", ["order_id"]),
])
def test_updates_keep_keys_and_row_counts(shop, job, table, key):
    target = tempfile.mkdtemp(prefix="update-test-") + "/out"
    out = job(shop, output_dir=target) if job is updates.markdown_slow_products else job(shop, output_path=target)
    before = shop.raw(table).select(*key).distinct()
    assert out.count() == before.count()
    assert _rows(out.select(*key)) == _rows(before)


def test_no_orphan_orders_after_deletes(spark, shop):
    out = tempfile.mkdtemp(prefix="delete-test-")
    records.delete_customers(shop, output_dir=out)
    after = shop.with_frames(customers_crud=spark.read.parquet(f"{out}/customers_crud"),
                             orders_crud=spark.read.parquet(f"{out}/orders_crud"))
    refs = {r.child_table + "." + r.child_column: r.orphan_rows for r in integrity.check_foreign_keys(after).collect()}
    assert refs["orders_crud.customer_id"] == 0


def test_scorecard_agrees_with_status_and_order_counts(shop):
    cards = scorecards.customer_scorecard(shop).collect()
    assert len(cards) == shop.customers().count()
    assert all((c.status == "active") == (c.order_count > 0) for c in cards)
    known = (shop.orders().join(shop.customers().select("customer_id"), "customer_id", "left_semi").count())
    assert sum(c.order_count for c in cards) == known


FORBIDDEN = ["CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]
