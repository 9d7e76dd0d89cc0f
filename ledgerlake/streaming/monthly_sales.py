"""Monthly net sales kept current while lines stream in.

Two tables are split by invoice day: the surviving line of each dedup key, and one revenue total per
day. A micro-batch merges its valid lines into the days that they fall on and sums those days again. So
a line that is later displaced by its survivor counts only through the survivor, late lines count in
their own month (no watermark, nothing dropped), and a read adds up one row per calendar day, however
long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import partial_sum, total_of
from ledgerlake.operators.dedup import DEDUP_KEY, SOURCE_RANK
from ledgerlake.sinks.daily import DAY, DailyTable
from ledgerlake.streaming.silver_merge import ROW_ORDER, cleaned_stream

LINE_SCHEMA = ("invoice_no string, stock_code string, customer_id bigint, invoice_date timestamp, quantity bigint, "
               "_source_rank int, _row_seq bigint, revenue double, date_id date")
TOTAL_SCHEMA = "date_id date, revenue struct<finite: decimal(38,12), infinite: double>"


def surviving_lines(spark: SparkSession, root: str) -> DailyTable:
    """The last line of each dedup key, with its revenue."""
    return DailyTable(spark, f"{root}/surviving_lines", LINE_SCHEMA)


def day_totals(spark: SparkSession, root: str) -> DailyTable:
    """One exact revenue total per day."""
    return DailyTable(spark, f"{root}/day_totals", TOTAL_SCHEMA)


def start(sources: dict[str, DataFrame], root: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None):
    """Start the live aggregation; returns the StreamingQuery."""
    lines = cleaned_stream(sources).where(F.col("_ok")).select(
        *DEDUP_KEY, SOURCE_RANK, ROW_ORDER, (F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.to_date("invoice_date").alias(DAY))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            survivors = surviving_lines(spark, root)
            days = survivors.merge(batch, epoch)
            if days:
                totals = survivors.read(days).groupBy(DAY).agg(partial_sum(F.col("revenue")).alias("revenue"))
                day_totals(spark, root).write(totals, days, epoch)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=available_now)
    return writer.start()


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly net sales after the last completed batch, oldest first."""
    return (day_totals(spark, root).read()
            .groupBy(F.year(DAY).cast("long").alias("anio"), F.month(DAY).cast("long").alias("mes"))
            .agg(total_of("revenue").alias("ventas_netas"))
            .orderBy("anio", "mes"))
