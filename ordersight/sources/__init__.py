"""Table sources: declared schemas, typed scans and the de-duplicated views."""

from ordersight.sources.tables import (DECLARED, FOREIGN_KEYS, PRIMARY_KEYS, TABLE_NAMES,
                                       Tables, as_tables, read_table, schema_of)

__all__ = ["DECLARED", "FOREIGN_KEYS", "PRIMARY_KEYS", "TABLE_NAMES", "Tables", "as_tables",
           "read_table", "schema_of"]
