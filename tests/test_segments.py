"""Segments, cohorts and reorder alerts on small hand-built tables."""

from decimal import Decimal

from fixtures import D, customer, header, line, tables
from ordersight.operators import segments


def test_rfm_scores_exclusions_and_copies(spark):
    # Made-up customers: A orders often and recently, E only long ago; X is not
    # a known customer; C's only order has no lines; a copy of B's order
    # counts once; D's second order is after the as-of date.
    headers = [header(1, "A", 1, D(2024, 12, 30)), header(2, "A", 1, D(2024, 11, 1)),
               header(3, "A", 1, D(2024, 10, 1)), header(4, "B", 1, D(2024, 12, 1)),
               header(4, "B", 1, D(2024, 12, 1)), header(5, "C", 1, D(2024, 6, 1)),
               header(6, "D", 1, D(2023, 1, 1)), header(7, "D", 1, D(2025, 2, 1)),
               header(8, "E  ", 1, D(2020, 1, 1)), header(9, "X", 1, D(2024, 12, 31))]
    lines = [line(1, 1, 10.0, 1), line(2, 1, 10.0, 1), line(3, 1, 10.0, 1), line(4, 1, 50.0, 2),
             line(4, 1, 50.0, 2), line(6, 1, 1.0, 1), line(7, 1, 999.0, 1), line(8, 1, 5.0, 1),
             line(9, 1, 1.0, 1)]
    shop = tables(spark, order_headers=headers, order_details=lines,
                  customers=[customer(c, f"Co {c}") for c in "ABCDE"])
    got = {r.customer_id: r for r in segments.customer_rfm_segments(shop, as_of=D(2024, 12, 31)).collect()}
    assert set(got) == set("ABCDE")
    assert (got["A"].recency_days, got["A"].frequency, got["A"].monetary) == (1, 3, Decimal("30.00"))
    assert (got["B"].frequency, got["B"].monetary) == (1, Decimal("100.00"))
    assert got["C"].monetary == Decimal("0.00")
    assert (got["D"].frequency, got["D"].monetary) == (1, Decimal("1.00"))
    # Five customers, five tiles: each score is the customer's rank.
    assert [got[c].r_score for c in "ABCDE"] == [5, 4, 3, 2, 1]
    assert [got[c].f_score for c in "BCDEA"] == [1, 2, 3, 4, 5]
    assert [got[c].m_score for c in "CDEAB"] == [1, 2, 3, 4, 5]
    assert {c: got[c].segment for c in "ABCDE"} == {"A": "champion", "B": "recent", "C": "steady",
                                                    "D": "steady", "E": "loyal"}


def test_cohorts_count_returning_customers(spark):
    # Made-up orders: A in Jan and Mar, B in Jan twice, C in Feb (copied), a
    # null customer and an undated order that count nowhere.
    headers = [header(1, "A", 1, D(2024, 1, 5)), header(2, "A", 1, D(2024, 3, 5)),
               header(3, "B", 1, D(2024, 1, 6)), header(4, "B", 1, D(2024, 1, 9)),
               header(5, "C", 1, D(2024, 2, 1)), header(5, "C", 1, D(2024, 2, 1)),
               header(6, None, 1, D(2024, 1, 1)), header(7, "A", 1, None)]
    shop = tables(spark, order_headers=headers)
    got = sorted(tuple(r) for r in segments.customer_retention_cohorts(shop).collect())
    assert got == [(2024, 1, 0, 2, 2, Decimal("100.00")), (2024, 1, 2, 2, 1, Decimal("50.00")),
                   (2024, 2, 0, 1, 1, Decimal("100.00"))]


def _product(pid, stock, on_order, reorder, discontinued=0):
    return (pid, f"item {pid}", 1, 1, "box", 1.0, stock, on_order, reorder, discontinued)


def test_reorder_alerts_rules_and_recent_demand(spark):
    # Made-up stock: 1 is short; 2 is covered by units on order; 3 has unknown
    # stock; 4 is discontinued; 5 is short with a null on-order count.
    products = [_product(1, 5, 0, 10), _product(2, 5, 6, 10), _product(3, None, 0, 10),
                _product(4, 0, 0, 10, discontinued=1), _product(5, 2, None, 3)]
    headers = [header(1, "A", 1, D(2024, 12, 31)), header(2, "A", 1, D(2024, 10, 1)),
               header(3, "A", 1, D(2024, 9, 30))]
    lines = [line(1, 1, 1.0, 4), line(2, 1, 1.0, 3), line(3, 1, 1.0, 100), line(1, 5, 1.0, 1)]
    shop = tables(spark, products=products, order_headers=headers, order_details=lines)
    got = {r.product_id: r for r in segments.reorder_alerts(shop).collect()}
    assert set(got) == {1, 5}
    assert (got[1].shortfall, got[1].recent_monthly_units) == (5, Decimal("2.33"))
    assert (got[5].units_on_order, got[5].shortfall, got[5].recent_monthly_units) == (None, 1, Decimal("0.33"))
