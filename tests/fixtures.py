"""Small hand-built tables for boundary and odd-row tests.

Every name, id and email below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from ordersight.sources.tables import DECLARED, Tables

D = dt.date


def sf_dir(scale: str = "sf0.01") -> str:
    """Folder of the test tables at one scale, below the folder that TEST_DATA_DIR names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def frame(spark, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, DECLARED[name])


def header(order_id, customer_id, employee_id, order_date, shipped=None, required=None, ship_via=1,
           freight=1.0, ship_region=None):
    return (order_id, customer_id, employee_id, order_date, required, shipped, ship_via, freight,
            "ship", "addr", "city", ship_region, "00000", "land")


def line(order_id, product_id, price, quantity, discount=0.0):
    return (order_id, product_id, price, quantity, discount)


def product(product_id, name, category_id, price, stock=10, supplier_id=1):
    return (product_id, name, supplier_id, category_id, "box", price, stock, 0, 0, 0)


def customer(customer_id, company, region=None):
    return (customer_id, company, "contact", "title", "addr", "city", region, "000", "land", "1", None)


def employee(employee_id, first, last, reports_to=None):
    return (employee_id, last, first, "title", "Mx.", D(1980, 1, 1), D(2010, 1, 1), "addr", "city", None,
            "000", "land", "1", "1", "notes", reports_to, None)


def tables(spark, **rows) -> Tables:
    """A bundle with the given tables; tables not given are empty."""
    frames = {name: frame(spark, name, rows.get(name, [])) for name in DECLARED}
    return Tables(spark, frames=frames)
