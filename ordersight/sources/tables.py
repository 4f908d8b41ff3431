"""Typed access to the order-management tables.

Each table is read from ``<data_dir>/<name>.parquet`` with its declared schema
(nothing is inferred). :class:`Tables` also provides the de-duplicated views
that every report starts from:

* ``lines()``  -- distinct rows of ``order_details`` (one per order and product)
* ``orders()`` -- distinct rows of ``order_headers`` (one per order id),
  customer ids without trailing blanks

Both are hash-partitioned by ``order_id`` before the de-duplication, so the
one shuffle that removes copies also co-locates lines with their order header:
the ``lines ⋈ orders`` join that most reports need reuses that partitioning and
the fact table crosses the network once.

Both use as many partitions as the stored rows call for. Left to itself, adaptive
execution sizes tasks by compressed bytes, and order lines compress so well that
one task would hold millions of them in memory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared column types of every table, as stored.
DECLARED = {
    "order_headers": (
        "order_id bigint, customer_id string, employee_id bigint, order_date date, "
        "required_date date, shipped_date date, ship_via bigint, freight float, "
        "ship_name string, ship_address string, ship_city string, ship_region string, "
        "ship_postal_code string, ship_country string"),
    "order_details": (
        "order_id bigint, product_id bigint, unit_price float, quantity smallint, discount float"),
    "products": (
        "product_id bigint, product_name string, supplier_id bigint, category_id bigint, "
        "quantity_per_unit string, unit_price float, units_in_stock smallint, "
        "units_on_order smallint, reorder_level smallint, discontinued int"),
    "customers": (
        "customer_id string, company_name string, contact_name string, contact_title string, "
        "address string, city string, region string, postal_code string, country string, "
        "phone string, fax string"),
    "employees": (
        "employee_id bigint, last_name string, first_name string, title string, "
        "title_of_courtesy string, birth_date date, hire_date date, address string, "
        "city string, region string, postal_code string, country string, home_phone string, "
        "extension string, notes string, reports_to bigint, photo_path string"),
    "suppliers": (
        "supplier_id bigint, company_name string, contact_name string, contact_title string, "
        "address string, city string, region string, postal_code string, country string, "
        "phone string, fax string, homepage string"),
    "categories": "category_id bigint, category_name string, description string",
    "shippers": "shipper_id bigint, company_name string, phone string",
    "customers_crud": "customer_id bigint, name string, email string, created_at timestamp_ntz",
    "orders_crud": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(10,2)"),
    "crud_requests": (
        "request_id bigint, op string, customer_id bigint, name string, email string, "
        "total_amount decimal(10,2), requested_at timestamp_ntz, received_at timestamp_ntz"),
}

# Primary key of every table.
PRIMARY_KEYS = {
    "order_headers": ["order_id"],
    "order_details": ["order_id", "product_id"],
    "products": ["product_id"],
    "customers": ["customer_id"],
    "employees": ["employee_id"],
    "suppliers": ["supplier_id"],
    "categories": ["category_id"],
    "shippers": ["shipper_id"],
    "customers_crud": ["customer_id"],
    "orders_crud": ["order_id"],
    "crud_requests": ["request_id"],
}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("order_details", "order_id", "order_headers", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "employee_id", "employees", "employee_id"),
    ("order_headers", "ship_via", "shippers", "shipper_id"),
    ("products", "category_id", "categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("employees", "reports_to", "employees", "employee_id"),
    ("orders_crud", "customer_id", "customers_crud", "customer_id"),
]

TABLE_NAMES = list(DECLARED)

# Stored lines or order headers that one task compares.
ROWS_PER_TASK = 500_000


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(DECLARED[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trim_trailing(col):
    """Remove trailing blanks only: "ABC  " is ABC; leading blanks and case stay."""
    return F.rtrim(col)


class Tables:
    """The tables of one data set, read lazily and on demand.

    ``frames`` replaces tables by ready DataFrames (hand-built inputs, or the
    output of an earlier job) without touching the files.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames = dict(frames or {})
        self._cache: dict[str, DataFrame] = {}
        self._order_partitions: int | None = None

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A bundle in which the named tables are replaced."""
        merged = {**self._frames, **frames}
        return Tables(self.spark, self.data_dir, merged)

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, with its declared types."""
        if name in self._frames:
            return self._frames[name]
        if self.data_dir is None:
            raise KeyError(f"no frame or folder for table {name}")
        return read_table(self.spark, self.data_dir, name)

    def _memo(self, key: str, build) -> DataFrame:
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def _stored_rows(self, name: str) -> int:
        """Rows in a table's files, from their footers; 0 for a ready DataFrame and for a table that isn't there."""
        if name in self._frames or self.data_dir is None:
            return 0
        try:
            return self.raw(name).count()
        except AnalysisException:
            return 0

    def _by_order(self, rows: DataFrame) -> DataFrame:
        """Rows partitioned by order_id, lines and headers alike, so that their join needs no further shuffle.

        Without files there is nothing to count, and adaptive execution decides.
        """
        if self._order_partitions is None:
            most = max(self._stored_rows("order_details"), self._stored_rows("order_headers"))
            self._order_partitions = most and max(self.spark.sparkContext.defaultParallelism, -(-most // ROWS_PER_TASK))
        if self._order_partitions == 0:
            return rows.repartition("order_id")
        return rows.repartition(self._order_partitions, "order_id")

    def lines(self, stored: DataFrame | None = None) -> DataFrame:
        """Distinct order lines, partitioned by order_id.

        Rows that agree on (order_id, product_id) are copies, so one row per
        key is the distinct rows. De-duplicating on the key (rather than on
        every column) lets the optimizer drop the columns a job never uses
        from the scan and the shuffle.

        ``stored`` gives the rows of ``order_details`` to look at, if not all.
        """
        if stored is None:
            return self._memo("lines", lambda: self._distinct_lines(self._by_order(self.raw("order_details"))))
        return self._distinct_lines(stored.repartition("order_id"))

    def orders(self, where: Column | None = None, stored: DataFrame | None = None) -> DataFrame:
        """Distinct order headers, partitioned by order_id, customer_id right-trimmed.

        Rows that agree on order_id are copies; as for :meth:`lines`, keeping
        one row per key reads only the header columns a job uses.

        ``where`` filters the stored rows before copies are removed. Copies
        are identical, so the result equals filtering afterwards, but the
        predicate reaches the Parquet scan (a filter on a non-key column cannot
        pass the de-duplication), and row groups outside a date range are
        skipped. It sees customer_id as stored, trailing blanks included.
        ``stored`` gives the rows of ``order_headers`` to look at, if not all.
        """
        if stored is not None:
            return self._distinct_orders((stored if where is None else stored.where(where)).repartition("order_id"))
        if where is None:
            return self._memo("orders", lambda: self._distinct_orders(self._by_order(self.raw("order_headers"))))
        return self._distinct_orders(self._by_order(self.raw("order_headers").where(where)))

    @staticmethod
    def _distinct_lines(lines: DataFrame) -> DataFrame:
        return lines.dropDuplicates(["order_id", "product_id"])

    @staticmethod
    def _distinct_orders(headers: DataFrame) -> DataFrame:
        return (headers.dropDuplicates(["order_id"])
                .withColumn("customer_id", trim_trailing(F.col("customer_id"))))

    def products(self) -> DataFrame:
        return self.raw("products")

    def customers(self) -> DataFrame:
        return self.raw("customers")

    def employees(self) -> DataFrame:
        return self.raw("employees")

    def suppliers(self) -> DataFrame:
        return self.raw("suppliers")

    def categories(self) -> DataFrame:
        return self.raw("categories")

    def shippers(self) -> DataFrame:
        return self.raw("shippers")

    def customers_crud(self) -> DataFrame:
        return self.raw("customers_crud")

    def orders_crud(self) -> DataFrame:
        return self.raw("orders_crud")

    def crud_requests(self) -> DataFrame:
        """Distinct change requests (copies delivered twice count once)."""
        return self._memo("crud_requests", lambda: self.raw("crud_requests").dropDuplicates(["request_id"]))


def as_tables(source, data_dir: str | None = None) -> Tables:
    """Accept a :class:`Tables` bundle, or a session plus the folder of the tables."""
    if isinstance(source, Tables):
        return source
    if isinstance(source, SparkSession):
        if data_dir is None:
            raise ValueError("a data folder is needed with a SparkSession")
        return Tables(source, data_dir)
    raise TypeError(f"expected Tables or SparkSession, got {type(source).__name__}")
