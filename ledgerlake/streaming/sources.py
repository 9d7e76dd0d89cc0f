"""Streaming reads of Parquet tables that grow by new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sinks.tables import is_folder


def table_stream(spark: SparkSession, folder: str, pattern: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of the entries of `folder` that match `pattern`, as a stream.

    An entry is a file or a table folder with files. A single table folder may be split into partition
    folders. The schema is taken from the files present when the stream starts.
    """
    path = f"{folder.rstrip('/')}/{pattern}"
    if not is_folder(spark, path):
        # In braces any name is a pattern; a stream takes a plain path only if it is a folder.
        path = f"{folder.rstrip('/')}/{{{pattern}}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
