"""Load landing files into bronze as they arrive, each file once.

The stream's rows are files (`path, modification_time, length, content`, as the binaryFile
source gives them). Each micro-batch decodes its new files exactly as the batch loader does and
writes their records to its own epoch folder of each bronze table. Paths already loaded by an
earlier epoch are skipped, so a file that arrives again is not loaded twice; a replayed epoch
overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sinks.tables import path_exists
from ledgerlake.sources import landing

FOLDERS = {"ecommerce_data": "/landing/ecommerce_data/", "online_retail": "/landing/online_retail/"}


def _loaded_paths(spark: SparkSession, root: str, dataset: str, epoch: int) -> DataFrame | None:
    """Paths that earlier batches loaded, from a table with one row per file."""
    path = f"{root}/loaded_files/{dataset}"
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("epoch") != epoch).select("path")


def start(files: DataFrame, root: str, checkpoint: str, folders: dict[str, str] = FOLDERS,
          available_now: bool = True, processing_time: str | None = None):
    """Start the incremental load; returns the StreamingQuery."""

    def write_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            for dataset, folder in folders.items():
                chosen = landing.loadable_files(batch, folder).dropDuplicates(["path"])
                done = _loaded_paths(spark, root, dataset, epoch)
                if done is not None:
                    chosen = chosen.join(done, "path", "left_anti")
                records = landing.read_records(chosen)
                records.write.mode("overwrite").parquet(f"{root}/bronze/{dataset}/epoch={epoch}")
                chosen.select("path").write.mode("overwrite").parquet(f"{root}/loaded_files/{dataset}/epoch={epoch}")
        finally:
            batch.unpersist()

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=available_now)
    return writer.start()


def loaded_records(spark: SparkSession, root: str, folders: dict[str, str] = FOLDERS) -> DataFrame:
    """All records loaded so far, with the dataset they belong to."""
    out = None
    for dataset in folders:
        path = f"{root}/bronze/{dataset}"
        if not path_exists(spark, path):
            continue
        part = spark.read.parquet(path).select(F.lit(dataset).alias("dataset"), *landing.RECORD_COLUMNS)
        out = part if out is None else out.unionByName(part)
    if out is None:
        schema = "dataset string, path string, record_no bigint, source_index bigint, invoice_no string, " \
                 "stock_code string, description string, quantity bigint, invoice_date string, " \
                 "unit_price double, customer_id double, country string"
        return spark.createDataFrame([], schema)
    return out
