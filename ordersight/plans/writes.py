"""Writing tables.

Jobs never overwrite the files they read: every update is computed as a new
DataFrame and written to its own path. Reading the written table back gives
later steps a plan with no lineage to the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet (replacing or appending) and return the written table.

    With ``partition_by`` and the session's dynamic partition-overwrite mode, an
    overwrite replaces only the partitions present in ``df``.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)
