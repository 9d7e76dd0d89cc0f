"""Gaps in the number sequence of invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip_whitespace

INVOICE_NUMBER = r"^[CcAa]?([0-9]{1,18})$"
#: Numbers are grouped by their upper bits, LEVEL_BITS at a time; three levels hold 18 digits.
LEVEL_BITS, LEVELS = 20, 3


def invoice_number(invoice: Column) -> Column:
    """The value of an invoice's digits, which credit notes and adjustments share; null for other text."""
    return F.nullif(F.regexp_extract(strip_whitespace(invoice), INVOICE_NUMBER, 1), F.lit("")).cast("long")


def missing_runs(numbers: DataFrame, group: str, number: str) -> DataFrame:
    """Runs of whole numbers that a group lacks between its smallest and its largest.

    Returns group, first_missing, last_missing and n_missing. Nulls are ignored. Gaps are found
    between neighbours within blocks of 2^20 numbers, then between neighbouring blocks, and so
    on, so that no task sorts a whole sequence, however it is spread.
    """
    spans = numbers.where(F.col(number).isNotNull()).select(group, F.col(number).alias("low"), F.col(number).alias("high")).distinct()
    found = None
    for level in range(1, LEVELS + 1):
        spans = spans.withColumn("block", F.shiftright("low", LEVEL_BITS * level))
        before = F.lag("high").over(Window.partitionBy(group, "block").orderBy("low"))
        gaps = spans.withColumn("before", before).where("low - before > 1").select(
            group, (F.col("before") + 1).alias("first_missing"), (F.col("low") - 1).alias("last_missing"))
        found = gaps if found is None else found.union(gaps)
        spans = spans.groupBy(group, "block").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return found.withColumn("n_missing", F.col("last_missing") - F.col("first_missing") + 1)
