"""Streaming sources: tables arriving as Parquet files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersight.sources.tables import schema_of


def stream_table(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of table ``name`` arriving in ``folder`` as a stream.

    The declared schema is applied (nothing is inferred). ``pattern`` selects
    the table's files, or folders of part files, by name (default
    ``<name>*.parquet``). The file source
    records every file it has read in the query's checkpoint, so a restarted
    query skips files it has already processed.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern or name + '*.parquet'}")


def run_to_completion(writer, checkpoint: str):
    """Start a stream writer with the available-now trigger and wait for it.

    Everything that has arrived is processed (in as many micro-batches as the
    source limits allow) and the query stops; the checkpoint lets the next run
    continue where this one ended.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
