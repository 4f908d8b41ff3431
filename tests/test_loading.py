"""The loading jobs' written outputs: what lands where, and reruns that replace."""

import os
import tempfile

from fixtures import D, customer, header, line, product, tables
from ordersight.plans import etl


def _shop(spark):
    # A made-up shop: a copied header, a header naming no customer, a null key,
    # a copied line, two lines sharing a key and a line naming no order.
    return tables(
        spark,
        order_headers=[header(1, "ALFKI  ", 1, D(2024, 1, 5)), header(1, "ALFKI  ", 1, D(2024, 1, 5)),
                       header(2, "NOONE", 1, D(2024, 1, 6)), header(None, "ALFKI", 1, D(2024, 1, 7))],
        order_details=[line(1, 10, 2.0, 3), line(1, 10, 2.0, 3), line(1, 10, 9.0, 1), line(9, 10, 1.0, 1)],
        products=[product(10, "bolt", 1, 2.0)],
        customers=[customer("ALFKI", "Alpha")],
        employees=[(1, "Doe", "Jo", None, None, None, None, None, None, None, None, None, None, None, None,
                    None, None)],
        categories=[(1, "parts", None)],
        suppliers=[(1, "Supply", None, None, None, None, None, None, None, None, None, None)],
        shippers=[(1, "Ship", None)])


def test_load_writes_kept_and_quarantined_rows_and_rerun_replaces(spark):
    out = tempfile.mkdtemp(prefix="load-test-")
    shop = _shop(spark)
    for _ in range(2):
        summary = {r.table_name: tuple(r)[1:] for r in etl.load_order_tables(shop, output_dir=out).collect()}
    assert summary["order_headers"] == (4, 1, 2, 1)
    assert summary["order_details"] == (4, 1, 3, 0)
    kept = spark.read.parquet(os.path.join(out, "tables", "order_headers")).collect()
    assert [(r.order_id, r.customer_id) for r in kept] == [(1, "ALFKI")]
    bad = spark.read.parquet(os.path.join(out, "quarantine", "order_headers"))
    assert {(r.order_id, r.reason) for r in bad.collect()} == {(2, "unknown_customer_id"), (None, "null_key")}
    reasons = sorted(r.reason for r in spark.read.parquet(os.path.join(out, "quarantine", "order_details")).collect())
    assert reasons == ["duplicate_key", "duplicate_key", "unknown_order_id"]
    # Both runs wrote the same rows: the second replaced the first.
    assert spark.read.parquet(os.path.join(out, "tables", "products")).count() == 1


def test_partitioned_lines_layout_and_rerun(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="lines-test-"), "lines")
    shop = tables(spark,
                  order_headers=[header(1, "A", 1, D(2024, 1, 5)), header(2, "A", 1, D(2024, 2, 6)),
                                 header(3, "A", 1, None)],
                  order_details=[line(1, 10, 2.0, 3), line(2, 10, 2.0, 1), line(2, 11, 1.5, 2, 0.1),
                                 line(3, 10, 1.0, 1)])
    for _ in range(2):
        got = etl.write_partitioned_lines(shop, output_path=out)
    assert got.count() == 4
    months = sorted(d for d in os.listdir(out) if d.startswith("order_year="))
    assert months == ["order_year=2024", "order_year=__HIVE_DEFAULT_PARTITION__"]
    assert sorted(os.listdir(os.path.join(out, "order_year=2024"))) == ["order_month=1", "order_month=2"]
    assert got.where("order_year = 2024 AND order_month = 2").count() == 2
