"""The distributed request replay against a plain sequential model."""

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pytest

from fixtures import sf_dir, tables
from ordersight.functions import keys
from ordersight.operators import records
from replay_model import history_sequential, replay_sequential

T = dt.datetime


def _expected(customers, orders, requests):
    cust = [dict(zip(["customer_id", "name", "email", "created_at"], r)) for r in customers]
    ords = [dict(zip(["order_id", "customer_id", "order_date", "total_amount"], r)) for r in orders]
    cols = ["request_id", "op", "customer_id", "name", "email", "total_amount", "requested_at", "received_at"]
    reqs = [dict(zip(cols, r)) for r in set(requests)]
    return replay_sequential(cust, ords, reqs)


def _check(result, expected):
    ec, eo, er = expected
    assert sorted(tuple(r) for r in result.customers.collect()) == sorted(tuple(c.values()) for c in ec)
    assert sorted(tuple(r) for r in result.orders.collect()) == sorted(tuple(o.values()) for o in eo)
    assert {r.request_id: r.reason for r in result.rejected.collect()} == er


def test_dependent_requests(spark):
    # Invented register and requests: emails freed and taken again, deletes
    # of created customers, late arrivals and a copy delivered twice.
    customers = [(1, "Ana", "a@x", T(2024, 1, 1)), (2, "Ben", "b@x", T(2024, 1, 1))]
    orders = [(10, 1, T(2024, 2, 1), Decimal("5.00")), (11, 2, T(2024, 2, 1), None),
              (12, None, T(2024, 2, 1), Decimal("1.00"))]

    def req(i, op, day, cid=None, name=None, email=None, amount=None, late=0):
        at = T(2025, 1, day)
        return (i, op, cid, name, email, amount, at, at + dt.timedelta(days=late))

    requests = [
        req(1, "create_customer", 2, name="Cy", email="a@x"),          # clash with Ana
        req(2, "set_email", 3, cid=1, email="z@x"),                     # frees a@x
        req(3, "create_customer", 4, name="Cy", email="a@x"),           # now fine -> id 3
        req(4, "create_order", 5, cid=3, amount=Decimal("7.00")),       # new customer exists -> 13
        req(5, "delete_customer", 6, cid=3),                            # drops order 13
        req(6, "create_order", 7, cid=3, amount=Decimal("1.00")),       # unknown now
        req(7, "delete_customer", 8, cid=3),                            # already gone
        req(8, "set_email", 9, cid=2, email="z@x"),                     # clash with Ana
        req(9, "set_email", 10, cid=2, email="b@x"),                    # own email
        req(10, "create_customer", 11, name=None, email="n@x"),
        req(11, "create_customer", 12, name="N" * 101, email="n@x"),
        req(12, "create_customer", 13, name="Di", email="e" * 101),
        req(13, "create_order", 14, cid=None, amount=Decimal("-1.00")),
        req(14, "set_email", 15, cid=99, email="q@x"),                  # unknown id: nothing
        req(15, "create_customer", 1, name="Ed", email="z@x", late=30),  # late but first: takes z@x
        req(15, "create_customer", 1, name="Ed", email="z@x", late=30),  # the same request again
        req(16, "set_email", 16, cid=4, email=None),
    ]
    shop = tables(spark, customers_crud=customers, orders_crud=orders, crud_requests=requests)
    result = records.replay_requests(shop)
    expected = _expected(customers, orders, requests)
    _check(result, expected)
    assert expected[2][2] == "duplicate_email" and expected[2][6] == "unknown_customer"


def _reader(folder: str):
    con = duckdb.connect()

    def read(name: str) -> list[tuple]:
        return con.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchall()
    return read


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_on_whole_tables(spark, scale):
    folder = sf_dir(scale)
    read = _reader(folder)
    expected = _expected(read("customers_crud"), read("orders_crud"), read("crud_requests"))
    result = records.replay_requests(spark, folder)
    _check(result, expected)


def test_passes_take_as_many_tasks_as_their_rows_need(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 10, raising=False)
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        for rows, tasks in ((10 * cores, cores), (10 * cores + 91, cores + 10)):
            requests = [(i, "set_email", 1, None, f"{i}@x", None, T(2025, 1, 1), T(2025, 1, 1)) for i in range(1, rows)]
            shop = tables(spark, customers_crud=[(1, "Ana", "a@x", T(2024, 1, 1))], crud_requests=requests)
            assert records.replay_requests(shop).logged.rdd.getNumPartitions() == tasks
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_single_kind_batches(spark):
    folder = sf_dir("sf0.01")
    read = _reader(folder)
    reqs = [r for r in read("crud_requests") if r[1] == "set_email"]
    ec, _, er = _expected(read("customers_crud"), read("orders_crud"), reqs)
    got = records.update_emails(spark, folder)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(c.values()) for c in ec)


def test_email_clash_sweep_matches_pairwise_check(spark):
    rng = random.Random(3)
    # Made-up emails; "hot@x" is named by about a third of the rows.
    emails = ["hot@x"] * 5 + [f"e{i}@x" for i in range(10)]
    intervals = []
    for _ in range(400):
        start = rng.randint(0, 300)
        end = rng.choice([start + rng.randint(1, 40), start - rng.randint(0, 5), 10 ** 12])
        intervals.append((rng.choice(emails), rng.randint(1, 8), start, end))
    probes = [(i, rng.choice(emails), rng.randint(1, 320), rng.choice([None, rng.randint(1, 8)]))
              for i in range(600)]
    want = {rid for rid, email, seq, me in probes
            if any(e == email and s < seq < end and (me is None or h != me) for e, h, s, end in intervals)}
    got = records._clashes(
        spark.createDataFrame(probes, "request_id long, email string, seq long, self long"),
        spark.createDataFrame(intervals, "email string, holder long, start long, end long"))
    assert {r.request_id for r in got.collect()} == want


REQUEST_COLS = ["request_id", "op", "customer_id", "name", "email", "total_amount", "requested_at", "received_at"]


def _history(customers, requests):
    return history_sequential([dict(zip(records.CUSTOMER_COLS, r)) for r in customers],
                              [dict(zip(REQUEST_COLS, r)) for r in set(requests)])


def test_history_of_random_requests(spark):
    # An invented log over few customers and emails, so that most requests depend on others; several at the same time.
    rng = random.Random(8)
    customers = [(i, f"C{i}", None if i == 3 else f"{i}@x", T(2024, 1, i)) for i in range(1, 6)]
    requests = []
    for i in range(40):
        op = rng.choice(["set_email"] * 7 + ["create_customer"] * 2 + ["delete_customer"])
        at = T(2025, 1, 1) + dt.timedelta(hours=rng.randrange(25))
        requests.append((i, op, None if op == "create_customer" else rng.choice([1, 1, 1, rng.randrange(1, 20), None]),
                         rng.choice(["N", "N" * 101, "M", "M"]) if op == "create_customer" else None,
                         None if op == "delete_customer" else rng.choice([None, "1@x", "2@x", "a@x", "b@x", "A@x", "e" * 101]),
                         None, at, at))
    shop = tables(spark, customers_crud=customers, crud_requests=requests + requests[:9])
    got = records.register_customer_history(shop)
    assert got.columns == ["customer_id", "version", "name", "email", "valid_from", "valid_to"]
    expected = _history(customers, requests)
    assert sorted(map(tuple, got.collect()), key=str) == expected
    assert max(r[1] for r in expected) > 2 and any(r[5] for r in expected)


def test_history_reads_as_the_register_at_any_time(spark, tmp_path):
    folder = sf_dir("odd")
    read = _reader(folder)
    records.register_customer_history(spark, folder, str(tmp_path))
    history = [tuple(r) for r in spark.read.parquet(str(tmp_path / "customer_history")).collect()]
    assert len({r[:2] for r in history}) == len(history)
    stored = {r[0] for r in read("customers_crud")}
    for until in (T(2025, 1, 20), T(2025, 3, 1, 12), T(2026, 1, 1)):
        customers, _, _ = _expected(read("customers_crud"), [], [r for r in read("crud_requests") if r[6] <= until])
        # Stored customers are known from the start, whatever their creation date.
        held = [(cid, name, email) for cid, version, name, email, start, end in history
                if (version == 1 and cid in stored or start <= until) and (end is None or end > until)]
        assert sorted(held) == sorted((c["customer_id"], c["name"], c["email"]) for c in customers)


def test_history_of_empty_tables(spark):
    assert records.register_customer_history(tables(spark)).collect() == []
