"""Streams stopped and restarted on the same checkpoint, with re-delivered and
late files, must end where a single batch over all rows ends."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from fixtures import sf_dir
from oracle import duck, rows_equal
from ordersight.operators.records import CUSTOMER_COLS, ORDER_COLS, replay_requests
from ordersight.sources.tables import Tables, schema_of
from ordersight.streaming import counts, incremental, requests, upserts
from ordersight.streaming.incremental import DAILY_REVENUE_STREAM_SQL, REFRESH_MONTHLY_REVENUE_SQL


def _pieces(folder: str, name: str, n: int, sort_by: str | None = None):
    """The table's rows as n Arrow pieces (optionally in order of a column)."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    if sort_by:
        table = table.sort_by([(sort_by, "ascending")])
    step = -(-table.num_rows // n)
    return [table.slice(i * step, step) for i in range(n)]


def _drop(landing: str, name: str, label: str, piece) -> None:
    pq.write_table(piece, os.path.join(landing, f"{name}_{label}.parquet"))


def _collect(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_line_upsert_survives_restart_and_redelivery(spark, root):
    folder = sf_dir("sf0.01")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    pieces = _pieces(folder, "order_details", 4)
    _drop(landing, "order_details", "a", pieces[0])
    _drop(landing, "order_details", "b", pieces[1])
    table, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    upserts.upsert_lines_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    # Later: a copy of an old file under a new name, and the remaining rows.
    _drop(landing, "order_details", "a-again", pieces[0])
    _drop(landing, "order_details", "c", pieces[2])
    _drop(landing, "order_details", "d", pieces[3])
    got = upserts.upsert_lines_stream(spark, landing, table, checkpoint)
    ok, msg = rows_equal(_collect(got), duck(folder).execute(upserts.UPSERT_ORDER_LINES_SQL).fetchall())
    assert ok, msg


def test_header_upsert_takes_late_backfill(spark, root):
    folder = sf_dir("sf0.01")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    # The newest orders arrive first; older orders are back-filled afterwards.
    pieces = _pieces(folder, "order_headers", 3, sort_by="order_date")
    _drop(landing, "order_headers", "new", pieces[2])
    table, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    upserts.upsert_headers_stream(spark, landing, table, checkpoint)
    _drop(landing, "order_headers", "old", pieces[0])
    _drop(landing, "order_headers", "mid", pieces[1])
    _drop(landing, "order_headers", "new-again", pieces[2])
    got = upserts.upsert_headers_stream(spark, landing, table, checkpoint)
    ok, msg = rows_equal(_collect(got), duck(folder).execute(upserts.UPSERT_ORDER_HEADERS_SQL).fetchall())
    assert ok, msg


def test_monthly_refresh_with_late_lines(spark, root):
    folder = sf_dir("sf0.01")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    orders = Tables(spark, folder).orders()
    pieces = _pieces(folder, "order_details", 3, sort_by="order_id")
    _drop(landing, "order_details", "p2", pieces[2])
    target = os.path.join(root, "monthly")
    incremental.monthly_revenue_table(spark, landing, orders, target)
    _drop(landing, "order_details", "p0", pieces[0])
    _drop(landing, "order_details", "p2-again", pieces[2])
    _drop(landing, "order_details", "p1", pieces[1])
    got = incremental.monthly_revenue_table(spark, landing, orders, target, max_files_per_trigger=2)
    ok, msg = rows_equal(_collect(got), duck(folder).execute(REFRESH_MONTHLY_REVENUE_SQL).fetchall())
    assert ok, msg


def test_request_counts_across_restarts(spark, root):
    folder = sf_dir("sf0.01")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    pieces = _pieces(folder, "crud_requests", 3, sort_by="received_at")
    _drop(landing, "crud_requests", "r1", pieces[1])
    table, checkpoint = os.path.join(root, "table"), os.path.join(root, "checkpoint")
    counts.request_counts_stream(spark, landing, table, checkpoint)
    _drop(landing, "crud_requests", "r0", pieces[0])
    _drop(landing, "crud_requests", "r1-again", pieces[1])
    _drop(landing, "crud_requests", "r2", pieces[2])
    got = counts.request_counts_stream(spark, landing, table, checkpoint)
    ok, msg = rows_equal(_collect(got), duck(folder).execute(counts.REQUEST_COUNTS_HOURLY_SQL).fetchall())
    assert ok, msg


def test_request_stream_matches_one_batch_replay(spark, root):
    folder = sf_dir("sf0.01")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    registers = Tables(spark, folder)
    # Requests arrive out of request order: the last third first.
    pieces = _pieces(folder, "crud_requests", 3, sort_by="requested_at")
    _drop(landing, "crud_requests", "late", pieces[2])
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    requests.apply_request_stream(spark, landing, registers, out, checkpoint)
    _drop(landing, "crud_requests", "early", pieces[0])
    _drop(landing, "crud_requests", "late-again", pieces[2])
    _drop(landing, "crud_requests", "middle", pieces[1])
    requests.apply_request_stream(spark, landing, registers, out, checkpoint, max_files_per_trigger=1)
    batch = replay_requests(registers)
    for name, cols in (("customers_crud", CUSTOMER_COLS), ("orders_crud", ORDER_COLS)):
        streamed = spark.read.schema(schema_of(name)).parquet(os.path.join(out, name))
        ok, msg = rows_equal(_collect(streamed.select(*cols)), _collect(getattr(batch, name.split("_")[0])
                                                                         .select(*cols)))
        assert ok, (name, msg)
    rejected = spark.read.parquet(os.path.join(out, "rejected"))
    ok, msg = rows_equal(_collect(rejected), _collect(batch.rejected.select(*rejected.columns)))
    assert ok, msg


def test_daily_revenue_with_late_lines_and_copies(spark, root):
    folder = sf_dir("sf0.01")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    orders = Tables(spark, folder).orders()
    pieces = _pieces(folder, "order_details", 3, sort_by="order_id")
    _drop(landing, "order_details", "p1", pieces[1])
    target = os.path.join(root, "daily")
    incremental.daily_revenue_table(spark, landing, orders, target)
    _drop(landing, "order_details", "p1-again", pieces[1])
    _drop(landing, "order_details", "p0", pieces[0])
    _drop(landing, "order_details", "p2", pieces[2])
    got = incremental.daily_revenue_table(spark, landing, orders, target, max_files_per_trigger=1)
    ok, msg = rows_equal(_collect(got), duck(folder).execute(DAILY_REVENUE_STREAM_SQL).fetchall())
    assert ok, msg


def test_lines_that_arrive_before_their_headers(spark, root):
    folder = sf_dir("sf0.01")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _drop(landing, "order_details", "all", _pieces(folder, "order_details", 1)[0])
    orders = Tables(spark, folder).orders()
    target = os.path.join(root, "monthly")
    incremental.monthly_revenue_table(spark, landing, orders.where("order_id % 2 = 0"), target)
    got = incremental.monthly_revenue_table(spark, landing, orders, target)
    ok, msg = rows_equal(_collect(got), duck(folder).execute(REFRESH_MONTHLY_REVENUE_SQL).fetchall())
    assert ok, msg


def test_streams_read_tables_stored_as_folders(spark, root):
    folder = sf_dir("sf0.001")
    for name in ("order_details", "order_headers", "crud_requests", "customers_crud", "orders_crud"):
        os.makedirs(os.path.join(root, f"{name}.parquet"))
        for i, piece in enumerate(_pieces(folder, name, 3)):
            pq.write_table(piece, os.path.join(root, f"{name}.parquet", f"part-{i}.parquet"))
    for query in (upserts.upsert_order_lines, upserts.upsert_order_headers, counts.request_counts_hourly,
                  incremental.daily_revenue_stream, incremental.refresh_monthly_revenue,
                  requests.crud_customers_after_requests, requests.crud_orders_after_requests,
                  requests.crud_rejected_requests):
        ok, msg = rows_equal(_collect(query(spark, root)), _collect(query(spark, folder)))
        assert ok, (query.__name__, msg)


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    rows = spark.sql("SELECT 1L AS request_id, 'set_email' AS op, TIMESTAMP_NTZ'2025-03-30 02:15:30.5' AS requested_at, "
                     "TIMESTAMP_NTZ'2025-03-30 02:16:00' AS received_at")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [r.window_start.hour for r in counts.hourly_request_counts(rows).collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("table", [incremental.monthly_revenue_table, incremental.daily_revenue_table])
def test_revenue_tables_without_matching_lines_are_empty_until_headers_come(spark, root, table):
    folder = sf_dir("sf0.001")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _drop(landing, "order_details", "all", _pieces(folder, "order_details", 1)[0])
    orders = Tables(spark, folder).orders()
    target = os.path.join(root, "report")
    assert _collect(table(spark, landing, orders.where("false"), target)) == []
    assert len(_collect(table(spark, landing, orders, target))) > 12


def test_one_late_request_replays_only_what_follows_a_snapshot(spark, root, monkeypatch):
    folder = sf_dir("odd")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    con = duck(folder)
    parts = ["requested_at < TIMESTAMP '2025-03-20' AND request_id % 97 != 5", "requested_at >= TIMESTAMP '2025-03-20'",
             "requested_at < TIMESTAMP '2025-03-20' AND request_id % 97 = 5"]
    replayed = []

    def counted(*args, requests, **kwargs):
        replayed.append(requests.count())
        return replay_requests(*args, requests=requests, **kwargs)
    monkeypatch.setattr(requests, "replay_requests", counted)
    out = os.path.join(root, "out")
    for number, part in enumerate(parts):
        _drop(landing, "crud_requests", str(number), con.sql(f"SELECT * FROM crud_requests WHERE {part}").to_arrow_table())
        requests.apply_request_stream(spark, landing, Tables(spark, folder), out, os.path.join(root, "checkpoint"))
    # The second batch starts from a snapshot; the third has requests from the first days on and can't.
    assert replayed[1] < replayed[0] / 2 and replayed[2] > replayed[0]
    whole = replay_requests(spark, folder)
    for name, expected in (("customers_crud", whole.customers), ("orders_crud", whole.orders), ("rejected", whole.rejected)):
        ok, msg = rows_equal(_collect(spark.read.parquet(f"{out}/{name}").select(*expected.columns)), _collect(expected))
        assert ok, (name, msg)
    monkeypatch.undo()
