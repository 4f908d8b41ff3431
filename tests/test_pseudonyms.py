"""Copies without personal data join and count like the originals."""

from pyspark.sql import functions as F

from fixtures import sf_dir
from oracle import duck
from ordersight.operators import pseudonyms

TABLES = ["customers", "employees", "suppliers", "order_headers"]
SECRET = "made-up key for this test"


def test_copies_join_alike_and_hold_nothing_personal(spark, tmp_path):
    folder = sf_dir("odd")
    got = pseudonyms.pseudonymise_sales_tables(spark, folder, str(tmp_path), SECRET)
    assert got.columns == ["order_id", "customer_code", "employee_code", "order_date", "ship_country"]
    original = duck(folder)
    copy = {name: spark.read.parquet(str(tmp_path / name)) for name in TABLES}
    for name, frame in copy.items():
        assert frame.count() == original.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchone()[0]
        for column in {*pseudonyms.NAMES, *pseudonyms.CUSTOMER_IDS, *pseudonyms.EMPLOYEE_IDS} & set(frame.columns):
            value = f"rtrim({column})" if column == "customer_id" else column
            distinct = original.execute(f"SELECT count(DISTINCT {value}), count({value}) FROM (SELECT DISTINCT * FROM {name})").fetchone()
            assert tuple(frame.selectExpr(f"count(DISTINCT {column})", f"count({column})").first()) == distinct
        assert all(frame.where(f"{c} IS NOT NULL").isEmpty() for c in set(pseudonyms.EMPTIED) & set(frame.columns))
    joined = copy["order_headers"].join(copy["customers"], "customer_id").join(copy["employees"], "employee_id").count()
    assert joined == original.execute("""
        SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers) o JOIN customers c ON c.customer_id = rtrim(o.customer_id)
        JOIN employees USING (employee_id)""").fetchone()[0]
    managers = copy["employees"].where("reports_to IS NOT NULL")
    assert managers.join(copy["employees"].selectExpr("employee_id AS reports_to"), "reports_to", "left_anti").count() == \
        original.execute("SELECT count(*) FROM employees WHERE reports_to NOT IN (SELECT employee_id FROM employees)").fetchone()[0]
    assert not any(SECRET.encode() in part.read_bytes() for part in tmp_path.rglob("*") if part.is_file())


def test_codes_depend_on_key_and_kind(spark):
    row = spark.range(1).select(*[pseudonyms.code(kind, value, key) for kind, value, key in (
        ("customer", F.lit("7"), "a"), ("customer", F.lit("7"), "a"), ("employee", F.lit("7"), "a"),
        ("customer", F.lit("7"), "b"), ("customer", F.lit(None), "a"))]).first()
    assert row[0] == row[1] and len({*row[1:4]}) == 3 and row[4] is None
