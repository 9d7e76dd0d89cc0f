"""Keep silver current as bronze lines arrive: clean, log rejects, upsert by the dedup key.

Each micro-batch cleans its lines exactly as the batch transform does, writes its rejects to
the reject log and merges its valid lines into the days of silver that they fall on. The survivor
of a key is fixed by an explicit order (source rank, then row order), so it does not depend on
arrival order or on how the sources interleave.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import is_valid_price
from ledgerlake.operators.conform import (REJECT_COLUMNS, REJECTION_REASON, SILVER_COLUMNS,
                                          clean_lines, harmonize_columns)
from ledgerlake.operators.dedup import SOURCE_RANK
from ledgerlake.plans.daily_load import SILVER_SCHEMA
from ledgerlake.sinks.daily import DAY, DailyTable

SOURCE_ORDER = ("ecommerce_data", "online_retail")
ROW_ORDER = "_row_seq"


def silver_table(spark: SparkSession, root: str) -> DailyTable:
    return DailyTable(spark, f"{root}/silver/transactions", SILVER_SCHEMA)


def cleaned_stream(sources: dict[str, DataFrame]) -> DataFrame:
    """Both sources' lines, cleaned, with their source rank and a price check flag."""
    out = None
    for rank, name in enumerate(SOURCE_ORDER):
        part = clean_lines(harmonize_columns(sources[name]), name).select(
            *SILVER_COLUMNS, ROW_ORDER, F.lit(rank).alias(SOURCE_RANK),
            is_valid_price(F.col("unit_price")).alias("_ok"))
        out = part if out is None else out.unionByName(part)
    return out


def start(sources: dict[str, DataFrame], root: str, checkpoint: str,
          run_time: dt.datetime | None = None, available_now: bool = True,
          processing_time: str | None = None):
    """Start the merge; returns the StreamingQuery."""
    reason = F.lit(REJECTION_REASON)
    when = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()

    def write_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            valid = batch.where("_ok").drop("_ok").withColumn(DAY, F.to_date("invoice_date"))
            silver_table(spark, root).merge(valid, epoch)
            rejects = batch.where(~F.col("_ok")).withColumns(
                {"rejection_reason": reason, "rejection_date": when})
            rejects.select(*REJECT_COLUMNS).write.mode("overwrite").parquet(f"{root}/rejects/epoch={epoch}")
        finally:
            batch.unpersist()

    writer = cleaned_stream(sources).writeStream.foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=available_now)
    return writer.start()


def current_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver as of the last completed batch: one survivor per dedup key."""
    return silver_table(spark, root).read().select(*SILVER_COLUMNS)


def reject_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/rejects").select(*REJECT_COLUMNS)
