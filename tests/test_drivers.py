"""Discount bands and late-shipment shares on small hand-built tables."""

from decimal import Decimal

from fixtures import D, header, line, product, tables
from ordersight.operators import drivers


def test_discount_bands_and_boundaries(spark):
    # Made-up lines with discounts on and around the band edges; product 9 has
    # no category and drops out.
    lines = [line(1, 1, 10.0, 1, 0.0), line(1, 2, 10.0, 2, 0.1), line(2, 1, 10.0, 1, 0.2),
             line(2, 2, 10.0, 1, 0.25), line(3, 1, 10.0, 1, 0.1), line(3, 9, 10.0, 1, 0.5)]
    shop = tables(spark, order_details=lines,
                  products=[product(1, "a", 1, 1.0), product(2, "b", 1, 1.0), product(9, "c", None, 1.0)],
                  categories=[(1, "tools", None)])
    got = {r.discount_band: tuple(r)[3:] for r in drivers.discount_effect_by_category(shop).collect()}
    assert got == {"none": (1, 1, Decimal("10.00"), Decimal("0.00")),
                   "low": (2, 3, Decimal("27.00"), Decimal("3.00")),
                   "medium": (1, 1, Decimal("8.00"), Decimal("2.00")),
                   "high": (1, 1, Decimal("7.50"), Decimal("2.50"))}


def test_late_shipments_per_driver(spark):
    # Made-up orders: shipped a day late, on the required date, early, not
    # shipped, and without a required date.
    headers = [header(1, "A", 1, D(2024, 1, 5), shipped=D(2024, 1, 11), required=D(2024, 1, 10), ship_via=1),
               header(2, "A", 1, D(2024, 1, 6), shipped=D(2024, 1, 10), required=D(2024, 1, 10), ship_via=2),
               header(3, "A", 2, D(2024, 2, 6), shipped=D(2024, 2, 7), required=D(2024, 2, 10), ship_via=1),
               header(4, "A", 2, D(2024, 2, 6), shipped=None, required=D(2024, 2, 10), ship_via=1),
               header(5, "A", 2, D(2024, 2, 6), shipped=D(2024, 2, 9), required=None, ship_via=1)]
    shop = tables(spark, order_headers=headers)
    got = {(r.dimension, r.value): (r.shipped_orders, r.late_orders, r.late_pct)
           for r in drivers.late_shipment_drivers(shop).collect()}
    assert got[("shipper", "1")] == (2, 1, Decimal("50.00"))
    assert got[("shipper", "2")] == (1, 0, Decimal("0.00"))
    assert got[("employee", "1")] == (2, 1, Decimal("50.00"))
    assert got[("employee", "2")] == (1, 0, Decimal("0.00"))
    assert got[("order_month", "2024-01")] == (2, 1, Decimal("50.00"))
    assert got[("ship_country", "land")] == (3, 1, Decimal("33.33"))
    assert len(got) == 7
