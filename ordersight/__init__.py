"""Order and sales analytics on Spark.

Reports, rollups, lookups, bulk updates, register maintenance, integrity checks
and streaming jobs over an order-management data set, written as DataFrame
functions. Every job takes either a :class:`~ordersight.sources.tables.Tables`
bundle or a ``SparkSession`` plus the folder holding the tables.
"""

from ordersight.session import build_session, scratch_dir
from ordersight.sources.tables import Tables, as_tables

__all__ = ["Tables", "as_tables", "build_session", "scratch_dir"]
