"""Product pairs, stock allocation, customer values and register transfers on hand-built tables, against plain versions."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from fixtures import D, customer, header, line, product, sf_dir, tables
from oracle import duck
from ordersight.operators import baskets, drivers, fulfilment, lifetime, recommendations, transfers


def test_pairs_of_small_and_large_orders(spark):
    # Made-up orders of very different sizes, with copies; small blocks, so that most are cut.
    rng = random.Random(6)
    orders = {i: rng.sample(range(40), rng.choice([1, 2, 3, 8, 30])) for i in range(60)}
    lines = [line(i, p, 1.0, 1) for i, held in orders.items() for p in held]
    shop = tables(spark, order_details=lines + lines[:20])
    together = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
    holders = Counter(p for held in orders.values() for p in held)
    expected = {(a, b): (n, pytest.approx(n * 60 / (holders[a] * holders[b]))) for (a, b), n in together.items()}
    for block in (4, 100):
        rows = baskets.products_bought_together(shop, block=block).collect()
        assert len(rows) == len(expected)
        assert {(r.product_a, r.product_b): (r.orders_together, r.lift) for r in rows} == expected


def test_an_order_of_thousands_of_lines_is_split(spark):
    held = spark.range(3000).selectExpr("1L AS order_id", "id AS product_id", "3000L AS products")
    blocks = baskets.block_pairs(held).selectExpr("low", "high", "size(held) AS n").collect()
    assert len(blocks) == 30 * 31 // 2
    # No task's share of the order is more than a few blocks.
    assert max(r.n for r in blocks) < 4 * baskets.ORDER_BLOCK


def test_stock_is_shared_oldest_first(spark):
    # Made-up backlog: widget 1 has 10 units, widget 2 an impossible stock, widget 9 is unknown.
    headers = [header(1, "A", 1, D(2024, 1, 2)), header(2, "A", 1, D(2024, 1, 1)), header(3, "A", 1, None),
               header(4, "A", 1, D(2023, 1, 1), shipped=D(2023, 1, 2)), header(5, "A", 1, D(2024, 1, 2)),
               header(6, "A", 1, D(2020, 1, 1))]
    lines = [line(1, 1, 1.0, 5), line(2, 1, 1.0, 4), line(2, 1, 1.0, 4), line(3, 1, 1.0, 1), line(4, 1, 1.0, 99),
             line(5, 1, 1.0, 3), line(1, 3, 1.0, 1), line(5, 2, 1.0, 1), line(6, 9, 1.0, 2), line(3, 3, 1.0, -4),
             line(77, 1, 1.0, 9)]
    shop = tables(spark, order_headers=headers + headers[:2], order_details=lines,
                  products=[product(1, "w", 1, 1.0, 10), product(2, "x", 1, 1.0, -5), product(3, "y", 1, 1.0, 1)])
    got = {(r.order_id, r.product_id): (r.allocated, r.ships_whole) for r in fulfilment.backlog_stock_allocation(shop).collect()}
    assert got == {(2, 1): (4, True), (1, 1): (5, True), (1, 3): (1, True), (5, 1): (1, False), (5, 2): (0, False),
                   (3, 1): (0, False), (3, 3): (0, False), (6, 9): (0, False)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_allocation_adds_up_to_stock_or_demand(spark, scale):
    folder = sf_dir(scale)
    stock = dict(duck(folder).execute("SELECT product_id, greatest(coalesce(units_in_stock, 0), 0) FROM products").fetchall())
    asked, given = defaultdict(int), defaultdict(int)
    for r in fulfilment.backlog_stock_allocation(spark, folder).collect():
        asked[r.product_id] += max(r.quantity, 0)
        given[r.product_id] += r.allocated
    assert asked and all(given[p] == min(asked[p], stock.get(p, 0)) for p in asked)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customer_values(spark, tmp_path, scale):
    folder = sf_dir(scale)
    values = lifetime.customer_lifetime_value(spark, folder, str(tmp_path)).collect()
    expected = duck(folder).execute("""
        WITH l AS (SELECT DISTINCT * FROM order_details),
        o AS (SELECT DISTINCT order_id, rtrim(customer_id) AS customer_id, year(order_date) AS y
              FROM order_headers WHERE order_date IS NOT NULL),
        t AS (SELECT order_id, sum(CAST(unit_price AS DECIMAL(12,2)) * quantity * (1 - CAST(discount AS DECIMAL(4,2)))) AS net
              FROM l GROUP BY order_id)
        SELECT customer_id, count(*) FILTER (y < 2024), round(coalesce(sum(net) FILTER (y = 2024), 0), 2),
               avg(CAST(round(net, 2) AS DOUBLE)) FILTER (y < 2024), coalesce(sum(net) FILTER (y = 2023), 0)
        FROM o LEFT JOIN t USING (order_id) WHERE customer_id IN (SELECT customer_id FROM customers)
        GROUP BY customer_id HAVING count(*) FILTER (y < 2024) > 0""").fetchall()
    got = {r.customer_id: r for r in values}
    assert len(values) == len(expected) > 100 and got.keys() == {r[0] for r in expected}
    repeating = 0.0
    for cid, orders, actual, mean, before in expected:
        r = got[cid]
        assert (r.past_orders, r.actual_revenue) == (orders, actual)
        assert r.avg_order_value is mean or float(r.avg_order_value) == pytest.approx(mean, abs=0.0051)
        repeating += abs(float(before - actual)) / len(expected)
    error = sum(abs(r.expected_revenue - float(r.actual_revenue)) for r in values) / len(values)
    assert error < repeating and min(r.expected_revenue for r in values) >= 0
    report = spark.read.parquet(str(tmp_path / "errors")).first()
    assert (report.year, report.customers) == (2024, len(values))
    assert report.mean_absolute_error == pytest.approx(error)
    assert report.error_of_repeating_last_year == pytest.approx(repeating, abs=0.01)


def test_customer_values_of_short_histories(spark):
    # Made-up orders: A has none with lines before 2024, B only orders in 2024, X is unknown.
    headers = [header(1, "A ", 1, D(2023, 5, 1)), header(2, "A", 1, D(2024, 5, 1)), header(3, "B", 1, D(2024, 5, 1)),
               header(4, "X", 1, D(2023, 5, 1)), header(5, "A", 1, None)]
    shop = tables(spark, customers=[customer("A", "a"), customer("B", "b")], order_headers=headers,
                  order_details=[line(2, 1, 2.0, 3)])
    row, = lifetime.customer_lifetime_value(shop).collect()
    assert tuple(row) == ("A", 1, None, Decimal("6.00"), 0.0)
    assert lifetime.customer_lifetime_value(tables(spark)).collect() == []


def test_refused_customers_refuse_their_orders(spark, tmp_path):
    # Made-up shop and register: B's name is too long for the register, order 3 is too large, 4 negative, 5 nobody's.
    shop = tables(
        spark, customers=[customer("C", "See"), customer("B", "b" * 101), customer("A", "Ay")],
        order_headers=[header(2, "A ", 1, D(2024, 1, 1)), header(1, "B", 1, D(2024, 1, 1)), header(3, "C", 1, None),
                       header(4, "C", 1, None), header(5, None, 1, None), header(6, "Z", 1, None), header(7, "C", 1, None)],
        order_details=[line(2, 1, 1.25, 3, 0.5), line(3, 1, 99_999_000.0, 1000), line(4, 1, 1.0, -1), line(7, 1, 0.0, 1)],
        customers_crud=[(7, "Old", None, None)], orders_crud=[(50, 7, None, None)])
    got = transfers.import_sales_into_register(shop, None, str(tmp_path), dt.datetime(2025, 1, 1))
    new_year = dt.datetime(2024, 1, 1)
    assert sorted(map(tuple, got.collect())) == [
        (50, 7, None, None), (51, 8, new_year, Decimal("1.88")), (52, None, None, None), (53, 9, None, Decimal("0.00"))]

    def written(name):
        return sorted(map(tuple, spark.read.parquet(str(tmp_path / name)).collect()), key=str)
    assert written("refused_customers") == [("B", "name_too_long")]
    assert written("refused_orders") == [(1, "B", "unknown_or_refused_customer"), (3, "C", "amount_too_large"),
                                         (4, "C", "negative_amount"), (6, "Z", "unknown_or_refused_customer")]
    assert written("customers_crud") == [(7, "Old", None, None), (8, "Ay", None, dt.datetime(2025, 1, 1)),
                                         (9, "See", None, dt.datetime(2025, 1, 1))]


def test_merged_customers_hand_over_their_orders(spark, tmp_path):
    # Made-up register: 2, 3 and 5 share an address in three spellings; blank and missing ones match nobody.
    people = [(5, "E", "A@x", None), (2, "B", " a@X ", None), (3, "C", "a@x", None), (4, "D", "  ", None),
              (6, "F", "", None), (7, "G", None, None), (8, "H", "\ta@x", None)]
    orders = [(1, 3, None, Decimal("1.50")), (2, 5, None, None), (3, 2, None, Decimal("2.00")), (4, None, None, Decimal("9.00")),
              (5, 99, None, Decimal("9.00")), (6, 7, None, None)]
    got = transfers.merge_duplicate_customers(tables(spark, customers_crud=people, orders_crud=orders), None, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == [
        (2, "B", " a@X ", 2, 3, Decimal("3.50")), (4, "D", "  ", 0, 0, None), (6, "F", "", 0, 0, None),
        (7, "G", None, 0, 1, None), (8, "H", "\ta@x", 0, 0, None)]
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "merged_customers")).collect()} == {(3, 2), (5, 2)}
    moved = {r.order_id: r.customer_id for r in spark.read.parquet(str(tmp_path / "orders_crud")).collect()}
    assert moved == {1: 2, 2: 2, 3: 2, 4: None, 5: 99, 6: 7}


def test_freight_is_spread_to_the_cent(spark):
    # Made-up orders: thirds of a cent, only negative amounts, no freight, and lines or orders on their own.
    headers = [header(1, "A", 1, None, freight=10.0), header(2, "A", 1, None, freight=0.05), header(3, "A", 1, None, freight=None),
               header(4, "A", 1, None, freight=9.0), header(6, "A", 1, None, freight=1.0)]
    lines = [line(1, 1, 5.0, 1), line(1, 2, 5.0, 1), line(1, 3, 5.0, 1), line(1, 4, 5.0, -1), line(2, 8, 1.0, -1), line(2, 9, 0.0, 1),
             line(3, 1, 5.0, 1), line(5, 1, 5.0, 1), line(6, 1, 1.0, 1), line(6, 2, 2.0, 1)]
    got = {(r.order_id, r.product_id): r.freight for r in fulfilment.freight_per_order_line(
        tables(spark, order_headers=headers + headers[:1], order_details=lines + lines[:2])).collect()}
    assert got == {k: Decimal(v) for k, v in {
        (1, 1): "3.34", (1, 2): "3.33", (1, 3): "3.33", (1, 4): "0", (2, 8): "0.03", (2, 9): "0.02", (3, 1): "0",
        (6, 1): "0.33", (6, 2): "0.67"}.items()}


def test_revenue_change_is_explained(spark):
    # Made-up sales: product 1 sells half as much at a higher price, 2 is dropped, 3 is new; nothing sells in 2022.
    headers = [header(y, "A", 1, D(y, 5, 1)) for y in (2020, 2021, 2023)]
    lines = [line(2020, 1, 10.0, 10), line(2020, 2, 1.0, 7), line(2021, 1, 12.0, 5), line(2021, 3, 2.0, 4), line(2023, 1, 1.0, 1)]
    shop = tables(spark, order_headers=headers, order_details=lines, categories=[(7, "tools", None)],
                  products=[product(i, "p", 7, 1.0) for i in (1, 2, 3)])
    row, = drivers.revenue_change_drivers(shop).collect()
    assert tuple(row) == (7, "tools", 2021, 107, 68, -50, 10, 8, -7)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recommendations(spark, tmp_path, scale):
    folder = sf_dir(scale)
    got = recommendations.recommend_products(spark, folder, str(tmp_path))
    assert got.columns == ["customer_id", "rank", "product_id", "bought_later"]
    con = duck(folder)
    bought = con.execute("""SELECT DISTINCT rtrim(customer_id), product_id, year(order_date) = 2024 FROM order_headers
                            JOIN order_details USING (order_id) WHERE order_date IS NOT NULL""").fetchall()
    before, later = ({(c, p) for c, p, latest in bought if latest == when} for when in (False, True))
    demand = con.execute("""
        SELECT p.product_id FROM products p LEFT JOIN (
            SELECT l.product_id, count(*) AS n FROM (SELECT DISTINCT * FROM order_details) l
            JOIN (SELECT DISTINCT * FROM order_headers) o USING (order_id) WHERE year(order_date) < 2024 GROUP BY ALL) d
        USING (product_id) WHERE discontinued = 0 ORDER BY n DESC NULLS LAST, p.product_id""").fetchall()
    per_customer, plain_hits = defaultdict(dict), 0
    for c, rank, p, flag in got.collect():
        assert (c, p) not in before and flag == ((c, p) in later) and rank not in per_customer[c]
        per_customer[c][rank] = p
    for c, in con.execute("SELECT customer_id FROM customers").fetchall():
        best = [p for p, in demand if (c, p) not in before][:10]
        plain_hits += sum((c, p) in later for p in best)
        assert sorted(per_customer[c]) == list(range(1, len(best) + 1)) and len(set(per_customer[c].values())) == len(best)
        assert set(per_customer[c].values()) <= {p for p, in demand}
    report = spark.read.parquet(str(tmp_path / "hits")).first()
    assert report.hits_of_most_ordered == plain_hits and report.hits == got.where("bought_later").count()
    assert report.hits >= 0.95 * plain_hits
