"""Customer and order registers: listings, views, inserts, updates, deletes and
the replay of the change-request log.

The registers are ``customers_crud`` (customer_id, name, email, created_at) and
``orders_crud`` (order_id, customer_id, order_date, total_amount). Changes
arrive as requests (``crud_requests``) and are applied in request order
(requested_at, then request_id), whatever their arrival order.

Rules a request must pass:

* create_customer: a name of 1..100 characters; an email that is null, or at
  most 100 characters and held by no current customer (exact text);
* set_email: the same email rule, the customer's own email excepted; on an id
  that is not current it does nothing (and does not fail);
* delete_customer: the id is current; its orders go with it;
* create_order: the customer is null or current; the amount is null or >= 0.

New ids continue after the largest existing id, in request order of the
successful requests.

Whether a request succeeds depends on earlier requests (an email freed or
taken, a customer created or deleted), so the log cannot be split by key.
:func:`replay_requests` solves it without a sequential loop: starting from a
guess of every request's outcome, it derives each customer's lifetime and
email intervals with joins and distributed numbering, re-judges every request
against that state (a sweep over each email's intervals), and repeats until no
outcome changes. A request's verdict depends only
on verdicts of earlier requests, so the first k requests are right after k
rounds and the only fixed point is the sequential answer; in practice the
chains of dependent requests are short and a few rounds suffice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.functions.keys import neighbour_value, number_rows, prefix_sum, tasks_for
from ordersight.plans.writes import write_table
from ordersight.session import checkpoint_root, scratch_dir
from ordersight.sources.tables import as_tables

NAME_LIMIT = 100
EMAIL_LIMIT = 100
# Failure reasons, in the order they are tested.
REASONS = ["missing_name", "name_too_long", "email_too_long", "duplicate_email",
           "unknown_customer", "negative_amount"]

CUSTOMER_COLS = ["customer_id", "name", "email", "created_at"]
ORDER_COLS = ["order_id", "customer_id", "order_date", "total_amount"]
INFINITY = 2 ** 62


# ---------------------------------------------------------------- listings and views


def list_customers(source, data_dir=None) -> DataFrame:
    """The customer register exactly as stored, with declared types."""
    t = as_tables(source, data_dir)
    return t.customers_crud().select(
        F.col("customer_id").cast("bigint"), F.col("name").cast("string"),
        F.col("email").cast("string"), F.col("created_at").cast("timestamp_ntz"))


LIST_CUSTOMERS_SQL = "SELECT customer_id, name, email, created_at FROM customers_crud"


def customer_total_spend(source, data_dir=None, keys=None) -> DataFrame:
    """Sum of order amounts per register customer that has orders (null if all are null)."""
    t = as_tables(source, data_dir)
    customers = t.customers_crud()
    if keys is not None:
        from ordersight.operators.lookups import key_frame
        customers = customers.join(key_frame(t.spark, keys, "customer_id", "bigint", None),
                                   "customer_id", "left_semi")
    spend = (t.orders_crud().where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.sum("total_amount").alias("total_amount")))
    return (customers.select("customer_id", "name").join(spend, "customer_id")
            .select("customer_id", "name", F.col("total_amount").cast("decimal(38,2)")))


CUSTOMER_TOTAL_SPEND_SQL = """
SELECT c.customer_id, c.name, CAST(sum(o.total_amount) AS DECIMAL(38,2)) AS total_amount
FROM customers_crud c JOIN orders_crud o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.name
"""


def orders_with_customer_names(source, data_dir=None, view_name: str | None = "orders_with_customer_names"
                               ) -> DataFrame:
    """Register orders of existing customers with the customer's name.

    Also registered as a temporary view for SQL users.
    """
    t = as_tables(source, data_dir)
    df = (t.orders_crud().join(t.customers_crud().select("customer_id", "name"), "customer_id")
          .select("name", "order_date", "total_amount"))
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


ORDERS_WITH_CUSTOMER_NAMES_SQL = """
SELECT c.name, o.order_date, o.total_amount
FROM customers_crud c JOIN orders_crud o ON o.customer_id = c.customer_id
"""


def customers_without_orders(source, data_dir=None, view_name: str | None = "customers_without_orders"
                             ) -> DataFrame:
    """Names of register customers with no orders; also a temporary view."""
    t = as_tables(source, data_dir)
    with_orders = t.orders_crud().select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    df = t.customers_crud().join(with_orders, "customer_id", "left_anti").select("name")
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c.name FROM customers_crud c
WHERE NOT EXISTS (SELECT 1 FROM orders_crud o WHERE o.customer_id = c.customer_id)
"""

# ---------------------------------------------------------------- single-kind batches


def apply_defaults(rows: DataFrame, defaults: dict[str, F.Column]) -> DataFrame:
    """Add each column of ``defaults`` that ``rows`` omits, with its default value.

    A column that is present keeps its values, nulls included: a default
    fills an omitted column, never an explicit null.
    """
    missing = {name: value for name, value in defaults.items() if name not in rows.columns}
    return rows.withColumns(missing) if missing else rows


def cascade_delete(child: DataFrame, fk: str, deleted_keys: DataFrame, key: str | None = None) -> DataFrame:
    """The rows of ``child`` whose ``fk`` names none of ``deleted_keys``.

    Rows with a null ``fk`` reference nothing and stay. One anti-join on the
    key; the deleted keys should be distinct.
    """
    keys = deleted_keys.select(F.col(key or fk).alias("_deleted"))
    return child.join(keys, child[fk] == keys["_deleted"], "left_anti")


def _requests(t, op: str) -> DataFrame:
    return t.crud_requests().where(F.col("op") == op)


def _name_reason() -> F.Column:
    name, email = F.col("name"), F.col("email")
    return (F.when(name.isNull(), "missing_name")
            .when(F.length(name) > NAME_LIMIT, "name_too_long")
            .when(email.isNotNull() & (F.length(email) > EMAIL_LIMIT), "email_too_long"))


def accepted_customers(t) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with new ids, rejected requests with a reason) for the
    create_customer requests of the log.

    With creations only, an email is taken when the register holds it or an
    earlier accepted request used it: the first request that passes the name
    and length rules wins each free email.
    """
    reqs = _requests(t, "create_customer").withColumn("reason", _name_reason())
    valid = reqs.where(F.col("reason").isNull())
    taken = t.customers_crud().select("email").where(F.col("email").isNotNull()).distinct()
    first = (valid.where(F.col("email").isNotNull())
             .groupBy("email").agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
             .select("email", F.col("_first.request_id").alias("_winner")))
    judged = (valid.join(first, "email", "left")
              .join(taken.withColumn("_taken", F.lit(True)), "email", "left")
              .withColumn("reason", F.when(F.col("email").isNotNull()
                                           & (F.col("_taken") | (F.col("_winner") != F.col("request_id"))),
                                           F.lit("duplicate_email")))
              .drop("_winner", "_taken"))
    rejected = reqs.where(F.col("reason").isNotNull()).unionByName(judged.where(F.col("reason").isNotNull()))
    start = t.customers_crud().agg(F.coalesce(F.max("customer_id"), F.lit(0))).scalar()
    accepted = number_rows(judged.where(F.col("reason").isNull()), ["requested_at", "request_id"],
                           start, out_col="customer_id_new")
    # A new customer's created_at is the time of its request.
    rows = apply_defaults(accepted.select(F.col("customer_id_new").alias("customer_id"), "name", "email",
                                          "requested_at"),
                          {"created_at": F.col("requested_at")})
    return rows.select(*CUSTOMER_COLS), rejected.select("request_id", "op", "reason")


def insert_customers(source, data_dir=None, output_dir: str | None = None) -> DataFrame:
    """Append accepted customer creations to the register; write rejects with a reason.

    Writes ``<output_dir>/customers_crud`` (the register with the new rows) and
    ``<output_dir>/rejected``.
    """
    t = as_tables(source, data_dir)
    root = output_dir or scratch_dir(t.spark, "insert-customers")
    rows, rejected = accepted_customers(t)
    write_table(rejected, f"{root}/rejected")
    register = write_table(t.customers_crud().select(*CUSTOMER_COLS), f"{root}/customers_crud")
    write_table(rows.select(*CUSTOMER_COLS), f"{root}/customers_crud", mode="append")
    return register.sparkSession.read.schema(register.schema).parquet(f"{root}/customers_crud")


INSERT_CUSTOMERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM crud_requests WHERE op = 'create_customer'),
v AS (SELECT * FROM r WHERE name IS NOT NULL AND length(name) <= 100
                        AND (email IS NULL OR length(email) <= 100)),
w AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY requested_at, request_id) AS k FROM v),
ok AS (SELECT * FROM w
       WHERE email IS NULL
          OR (k = 1 AND email NOT IN (SELECT email FROM customers_crud WHERE email IS NOT NULL)))
SELECT customer_id, name, email, created_at FROM customers_crud
UNION ALL
SELECT (SELECT max(customer_id) FROM customers_crud)
         + row_number() OVER (ORDER BY requested_at, request_id) AS customer_id,
       name, email, requested_at AS created_at
FROM ok
"""


def accepted_orders(t) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with new ids, rejected requests) for the create_order requests."""
    known = t.customers_crud().select("customer_id").withColumn("_known", F.lit(True))
    reqs = (_requests(t, "create_order").join(known, "customer_id", "left")
            .withColumn("reason", F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(),
                                         F.lit("unknown_customer"))
                        .when(F.col("total_amount") < 0, F.lit("negative_amount"))))
    start = t.orders_crud().agg(F.coalesce(F.max("order_id"), F.lit(0))).scalar()
    accepted = number_rows(reqs.where(F.col("reason").isNull()), ["requested_at", "request_id"],
                           start, out_col="order_id")
    # A new order's order_date is the time of its request.
    rows = apply_defaults(accepted.select("order_id", "customer_id", "requested_at",
                                          F.col("total_amount").cast("decimal(10,2)")),
                          {"order_date": F.col("requested_at")})
    return rows.select(*ORDER_COLS), reqs.where(F.col("reason").isNotNull()).select("request_id", "op", "reason")


def insert_orders(source, data_dir=None, output_dir: str | None = None) -> DataFrame:
    """Append accepted order creations to the order register; write rejects with a reason."""
    t = as_tables(source, data_dir)
    root = output_dir or scratch_dir(t.spark, "insert-orders")
    rows, rejected = accepted_orders(t)
    write_table(rejected, f"{root}/rejected")
    register = write_table(t.orders_crud().select(*ORDER_COLS), f"{root}/orders_crud")
    write_table(rows.select(*ORDER_COLS), f"{root}/orders_crud", mode="append")
    return register.sparkSession.read.schema(register.schema).parquet(f"{root}/orders_crud")


INSERT_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM crud_requests WHERE op = 'create_order'),
ok AS (SELECT * FROM r
       WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers_crud))
         AND (total_amount IS NULL OR total_amount >= 0))
SELECT order_id, customer_id, order_date, total_amount FROM orders_crud
UNION ALL
SELECT (SELECT max(order_id) FROM orders_crud) + row_number() OVER (ORDER BY requested_at, request_id),
       customer_id, requested_at, CAST(total_amount AS DECIMAL(10,2))
FROM ok
"""


def delete_customers(source, data_dir=None, output_dir: str | None = None) -> DataFrame:
    """Delete the customers named by delete requests, with their orders.

    Unknown ids are rejected. The order register is written before the
    customer register, so no order is left without its customer at any time.
    """
    t = as_tables(source, data_dir)
    root = output_dir or scratch_dir(t.spark, "delete-customers")
    ids = _requests(t, "delete_customer").select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known = t.customers_crud().select("customer_id")
    deleted = ids.join(known, "customer_id", "left_semi")
    write_table(ids.join(known, "customer_id", "left_anti"), f"{root}/rejected_ids")
    orders = write_table(cascade_delete(t.orders_crud(), "customer_id", deleted).select(*ORDER_COLS),
                         f"{root}/orders_crud")
    write_table(t.customers_crud().join(deleted, "customer_id", "left_anti").select(*CUSTOMER_COLS),
                f"{root}/customers_crud")
    return orders


DELETE_CUSTOMERS_SQL = """
SELECT * FROM orders_crud o
WHERE o.customer_id IS NULL
   OR o.customer_id NOT IN (SELECT customer_id FROM crud_requests
                            WHERE op = 'delete_customer' AND customer_id IS NOT NULL
                              AND customer_id IN (SELECT customer_id FROM customers_crud))
"""

# ---------------------------------------------------------------- replay of the log


@dataclass
class RegisterState:
    """Both registers and the requests refused so far; new ids continue after ``largest_ids``."""
    customers: DataFrame
    orders: DataFrame
    rejected: DataFrame
    largest_ids: tuple[int, int]


@dataclass
class ReplayResult:
    customers: DataFrame
    orders: DataFrame
    outcomes: DataFrame  # request_id, op, seq, status (applied / noop / failed), reason
    rounds: int
    lives: DataFrame  # customers there ever were: register columns with the first email, birth and death (seq), deleted_at
    email_changes: DataFrame  # customer_id, seq, email, requested_at of every set_email that took effect
    all_orders: DataFrame  # register columns and seq (0 if stored before) of every order there ever was
    logged: DataFrame  # the requests with their seq
    largest_ids: tuple[int, int]  # customer and order id after which new ones continued
    tasks: int  # tasks that shared each pass over the customers and requests

    @property
    def rejected(self) -> DataFrame:
        return self.outcomes.where(F.col("status") == "failed").select("request_id", "op", "reason")

    def as_of(self, moment: dt.datetime) -> RegisterState:
        """The state after all requests up to ``moment`` and before the later ones."""
        last = self.logged.where(F.col("requested_at") <= F.lit(moment)).agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
        born = self.lives.where(F.col("birth") <= last)
        ordered = self.all_orders.where(F.col("seq") <= last)
        emails = (born.select("customer_id", F.col("birth").alias("seq"), "email")
                  .unionByName(self.email_changes.where(F.col("seq") <= last).select("customer_id", "seq", "email"))
                  .groupBy("customer_id").agg(F.max_by("email", "seq").alias("email")))
        here = born.where(F.col("death").isNull() | (F.col("death") > last)).drop("email").join(emails, "customer_id")
        gone = born.where(F.col("death") <= last).select("customer_id")
        largest = (max(self.largest_ids[0], born.agg(F.max("customer_id")).first()[0] or 0),
                   max(self.largest_ids[1], ordered.agg(F.max("order_id")).first()[0] or 0))
        return RegisterState(here.select(*CUSTOMER_COLS), cascade_delete(ordered, "customer_id", gone).select(*ORDER_COLS),
                             self.outcomes.where((F.col("status") == "failed") & (F.col("seq") <= last))
                             .select("request_id", "op", "reason"), largest)


def _lifetimes(initial: DataFrame, creates: DataFrame, deletes: DataFrame, start_id, tasks: int) -> DataFrame:
    """customer_id, birth seq, first email, name, created_at, death seq (null if alive).

    Successful creations get ids in seq order after ``start_id``; the first
    delete after a customer's birth ends its life.
    """
    ok = creates.where(F.col("ok"))
    born = number_rows(ok.select("seq", "name", "email", "requested_at"), ["seq"], start_id,
                       out_col="customer_id", partitions=tasks)
    people = (initial.select("customer_id", F.lit(0).cast("long").alias("birth"), "email", "name",
                             "created_at")
              .unionByName(born.select("customer_id", F.col("seq").alias("birth"), "email", "name",
                                       F.col("requested_at").alias("created_at"))))
    deaths = (deletes.select("customer_id", F.col("seq").alias("dseq"))
              .join(people.select("customer_id", "birth"), "customer_id")
              .where(F.col("dseq") > F.col("birth"))
              .groupBy("customer_id").agg(F.min("dseq").alias("death")))
    return people.join(deaths, "customer_id", "left")


def _email_intervals(people: DataFrame, set_emails: DataFrame, tasks: int) -> DataFrame:
    """email, holder, [start, end) in seq units, for every held non-null email."""
    firsts = people.select("customer_id", F.col("birth").alias("start"), "email", "death")
    changes = (set_emails.where(F.col("ok"))
               .select("customer_id", F.col("seq").alias("start"), "email")
               .join(people.select("customer_id", "death"), "customer_id"))
    events = neighbour_value(firsts.unionByName(changes), ["start"], "start", "_next",
                             partition_cols=("customer_id",), partitions=tasks)
    return (events.withColumn("end", F.coalesce(F.col("_next"), F.col("death"), F.lit(INFINITY)))
            .where(F.col("email").isNotNull())
            .select("email", F.col("customer_id").alias("holder"), "start", "end"))


def _clashes(probes: DataFrame, intervals: DataFrame, tasks: int | None = None) -> DataFrame:
    """request_ids of probes (email, seq, self) whose email is held by someone else at seq.

    A sweep rather than a range join. Per email, interval starts (+1), interval
    ends (-1) and probes are ordered by position, with ends before a probe at
    the same position and starts after it. The number of intervals holding a
    probe's email at its seq is then the sum of the events before it, and the
    probe's own intervals are counted the same way per (email, holder) and
    subtracted. No pairs of rows are formed, so an email named by a third of all
    requests spreads over many tasks instead of one quadratic join task.
    Intervals with start >= end hold nothing and are left out.
    """
    held = intervals.where(F.col("start") < F.col("end"))
    no_request = F.lit(None).cast("bigint").alias("request_id")
    events = (held.select("email", "holder", F.col("start").alias("pos"), F.lit(2).alias("_rank"),
                          F.lit(1).alias("_w"), no_request)
              .unionByName(held.select("email", "holder", F.col("end").alias("pos"), F.lit(0).alias("_rank"),
                                       F.lit(-1).alias("_w"), no_request))
              .unionByName(probes.select("email", F.col("self").alias("holder"), F.col("seq").alias("pos"),
                                         F.lit(1).alias("_rank"), F.lit(0).alias("_w"), "request_id")))
    swept = prefix_sum(events, ["email"], ["pos", "_rank"], "_w", "_any", partitions=tasks, also={"_own": ["holder"]})
    return (swept.where((F.col("_rank") == 1) & (F.col("_any") - F.col("_own") > 0))
            .select("request_id").withColumn("_clash", F.lit(True)))


def _alive_at(requests: DataFrame, people: DataFrame) -> DataFrame:
    """requests with ``_alive``: their customer_id is current just before their seq."""
    life = people.select(F.col("customer_id").alias("_cid"), "birth", "death")
    r = requests.join(life, requests["customer_id"] == life["_cid"], "left")
    alive = (F.col("_cid").isNotNull() & (F.col("birth") < F.col("seq"))
             & (F.col("death").isNull() | (F.col("seq") < F.col("death"))))
    return r.withColumn("_alive", alive).drop("_cid", "birth", "death")


def replay_requests(source, data_dir=None, requests: DataFrame | None = None,
                    largest_ids: tuple[int, int] = (0, 0)) -> ReplayResult:
    """Apply every distinct request once, in request order, to both registers.

    New customers and orders get ids after the registers' largest, or after
    ``largest_ids`` where a larger one was given to someone deleted since.
    """
    t = as_tables(source, data_dir)
    spark = t.spark
    checkpoint_root(spark)
    reqs = (requests if requests is not None else t.crud_requests()).distinct()
    initial = t.customers_crud().select(*CUSTOMER_COLS)
    largest, known = initial.agg(F.max("customer_id"), F.count(F.lit(1))).first()
    start_id = max(largest_ids[0], largest or 0)
    tasks = tasks_for(spark, known + (t.raw("crud_requests") if requests is None else requests).count())
    logged = number_rows(reqs, ["requested_at", "request_id"], 0, out_col="seq", partitions=tasks).checkpoint()
    local_reason = _name_reason()

    creates0 = (logged.where(F.col("op") == "create_customer")
                .withColumn("local", local_reason)
                .withColumn("ok", F.col("local").isNull()).checkpoint())
    sets0 = (logged.where(F.col("op") == "set_email")
             .withColumn("local", F.when(F.col("email").isNotNull() & (F.length("email") > EMAIL_LIMIT),
                                         F.lit("email_too_long")))
             .withColumn("ok", F.col("local").isNull()).checkpoint())
    deletes = logged.where(F.col("op") == "delete_customer").checkpoint()

    creates, sets = creates0, sets0
    rounds = 0
    while True:
        rounds += 1
        people = _lifetimes(initial, creates, deletes, start_id, tasks).checkpoint()
        intervals = _email_intervals(people, sets, tasks).checkpoint()
        c_probe = creates.where(F.col("local").isNull() & F.col("email").isNotNull()).select(
            "request_id", "email", "seq", F.lit(None).cast("bigint").alias("self"))
        s_alive = _alive_at(sets.drop("ok"), people)
        s_probe = s_alive.where(F.col("_alive") & F.col("local").isNull() & F.col("email").isNotNull()).select(
            "request_id", "email", "seq", F.col("customer_id").alias("self"))
        clash = _clashes(c_probe.unionByName(s_probe), intervals, tasks)
        new_creates = (creates.drop("ok").join(clash, "request_id", "left")
                       .withColumn("ok", F.col("local").isNull() & F.col("_clash").isNull())
                       .drop("_clash").checkpoint())
        new_sets = (s_alive.join(clash, "request_id", "left")
                    .withColumn("ok", F.col("_alive") & F.col("local").isNull() & F.col("_clash").isNull())
                    .drop("_clash").checkpoint())
        changed = (new_creates.select("request_id", "ok").unionByName(new_sets.select("request_id", "ok"))
                   .join(creates.select("request_id", F.col("ok").alias("was"))
                         .unionByName(sets.select("request_id", F.col("ok").alias("was"))), "request_id")
                   .where(F.col("ok") != F.col("was")))
        stable = changed.isEmpty()
        creates, sets = new_creates, new_sets.drop("_alive")
        if stable:
            break
        if rounds > 1 + logged.count():
            raise RuntimeError("request replay did not converge")

    last_change = (people.select("customer_id", F.col("birth").alias("start"), "email")
                   .unionByName(sets.where(F.col("ok")).select("customer_id", F.col("seq").alias("start"), "email"))
                   .groupBy("customer_id").agg(F.max_by("email", "start").alias("email")))
    customers = (people.where(F.col("death").isNull()).drop("email")
                 .join(last_change, "customer_id")
                 .select(*CUSTOMER_COLS))

    orders_req = _alive_at(logged.where(F.col("op") == "create_order"), people)
    orders_req = orders_req.withColumn(
        "reason", F.when(F.col("customer_id").isNotNull() & ~F.col("_alive"), F.lit("unknown_customer"))
        .when(F.col("total_amount") < 0, F.lit("negative_amount")))
    start_order = max(largest_ids[1], t.orders_crud().agg(F.max("order_id")).first()[0] or 0)
    new_orders = number_rows(orders_req.where(F.col("reason").isNull()), ["seq"], start_order,
                             out_col="order_id", partitions=tasks)
    gone = people.where(F.col("death").isNotNull()).select("customer_id")
    all_orders = (t.orders_crud().select(*ORDER_COLS, F.lit(0).cast("long").alias("seq"))
                  .unionByName(new_orders.select("order_id", "customer_id",
                                                 F.col("requested_at").alias("order_date"),
                                                 F.col("total_amount").cast("decimal(10,2)"), "seq")))
    orders = cascade_delete(all_orders, "customer_id", gone).select(*ORDER_COLS)

    deaths = people.where(F.col("death").isNotNull()).select(F.col("death").alias("seq"),
                                                            F.lit(True).alias("_ok"))
    delete_out = (deletes.join(deaths, "seq", "left")
                  .withColumn("reason", F.when(F.col("_ok").isNull(), F.lit("unknown_customer"))))
    create_reason = F.coalesce(F.col("local"), F.when(~F.col("ok"), F.lit("duplicate_email")))
    set_status = (F.when(~F.col("_alive"), F.lit("noop")))
    outcomes = (creates.select("request_id", "op", "seq", create_reason.alias("reason"),
                               F.lit(None).cast("string").alias("_status"))
                .unionByName(_alive_at(sets.drop("ok"), people).join(
                    sets.select("request_id", "ok"), "request_id")
                    .select("request_id", "op", "seq",
                            F.when(F.col("_alive") & ~F.col("ok"),
                                   F.coalesce(F.col("local"), F.lit("duplicate_email"))).alias("reason"),
                            set_status.alias("_status")))
                .unionByName(delete_out.select("request_id", "op", "seq", "reason",
                                               F.lit(None).cast("string").alias("_status")))
                .unionByName(orders_req.select("request_id", "op", "seq", "reason",
                                               F.lit(None).cast("string").alias("_status")))
                .withColumn("status", F.coalesce(F.col("_status"),
                                                 F.when(F.col("reason").isNotNull(), F.lit("failed"))
                                                 .otherwise(F.lit("applied"))))
                .drop("_status"))
    ended = logged.select(F.col("seq").alias("death"), F.col("requested_at").alias("deleted_at"))
    lives = people.join(ended, "death", "left").select(*CUSTOMER_COLS, "birth", "death", "deleted_at")
    changes = sets.where(F.col("ok")).select("customer_id", "seq", "email", "requested_at")
    return ReplayResult(customers, orders, outcomes, rounds, lives, changes, all_orders, logged, (start_id, start_order), tasks)


def register_customer_history(source, data_dir=None, output_dir: str | None = None) -> DataFrame:
    """Every customer there ever was, in dated versions: one when first known, and one per change of email.

    A version holds from ``valid_from`` until before ``valid_to``, which is null if it
    still holds; a deletion ends the last one. Setting the same email again starts
    none. The register as of a time is the versions that hold then. Writes
    ``<output_dir>/customer_history``.

    Versions are compared and numbered over ranges of rows, not customer by
    customer, so one customer with very many changes is shared out by many tasks.
    """
    t = as_tables(source, data_dir)
    root = output_dir or scratch_dir(t.spark, "customer-history")
    replay = replay_requests(t)
    # An email in a struct tells "none before" from "null before".
    states = (replay.lives.select("customer_id", F.lit(0).cast("long").alias("seq"), F.struct("email").alias("state"),
                                  F.col("created_at").alias("valid_from"))
              .unionByName(replay.email_changes.select("customer_id", "seq", F.struct("email").alias("state"),
                                                       F.col("requested_at").alias("valid_from"))))
    versions = (neighbour_value(states, ["seq"], "state", "before", offset=-1, partition_cols=("customer_id",),
                                partitions=replay.tasks)
                .where(~F.col("state").eqNullSafe(F.col("before"))).withColumn("one", F.lit(1)))
    numbered = prefix_sum(versions, ["customer_id"], ["seq"], "one", "earlier", partitions=replay.tasks)
    ends = numbered.select("customer_id", (F.col("earlier") - 1).alias("earlier"), F.col("valid_from").alias("replaced_at"))
    history = (numbered.join(ends, ["customer_id", "earlier"], "left")
               .join(replay.lives.select("customer_id", "name", "deleted_at"), "customer_id")
               .select("customer_id", (F.col("earlier") + 1).cast("int").alias("version"), "name", "state.email", "valid_from",
                       F.coalesce("replaced_at", "deleted_at").alias("valid_to")))
    return write_table(history, f"{root}/customer_history")


def update_emails(source, data_dir=None, output_dir: str | None = None) -> DataFrame:
    """Apply the set_email requests in request order; unknown ids do nothing,
    too-long or clashing emails are rejected. Writes the register and the rejects."""
    t = as_tables(source, data_dir)
    root = output_dir or scratch_dir(t.spark, "update-emails")
    result = replay_requests(t, requests=t.crud_requests().where(F.col("op") == "set_email"))
    write_table(result.rejected, f"{root}/rejected")
    return write_table(result.customers, f"{root}/customers_crud")
