"""Layer tables stored as Parquet under a folder, one `<name>.parquet` entry per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ECOMMERCE = "ecommerce_data"
RETAIL = "online_retail"
LANDING = "landing_files"
REJECT_HISTORY = "rejected_history"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A whole layer table. Parquet scans prune columns and push filters down by themselves."""
    return spark.read.parquet(table_path(folder, name))
