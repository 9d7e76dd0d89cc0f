"""Merge the sources and keep one line per dedup key.

Keep-last is defined by an explicit order (source rank, then row order), never by the
physical position of rows, so the result is the same under any partitioning and on a re-run.
The window partitions by the whole key, which holds the invoice number, so no key is hot; and
Spark runs a partial group limit before the shuffle, so copies collapse map-side.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEDUP_KEY = ("invoice_no", "stock_code", "customer_id", "invoice_date", "quantity")
SOURCE_RANK = "_source_rank"
ROW_ORDER = ("_row_seq",)


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, adding each frame's position as its rank; later frames win."""
    out = None
    for rank, frame in enumerate(frames):
        ranked = frame.withColumn(SOURCE_RANK, F.lit(rank))
        out = ranked if out is None else out.unionByName(ranked, allowMissingColumns=True)
    if out is None:
        raise ValueError("union_sources needs at least one frame")
    return out


def keep_last(df: DataFrame, key: Sequence[str] = DEDUP_KEY,
              order: Sequence[str] = (SOURCE_RANK,) + ROW_ORDER) -> DataFrame:
    """One row per key (nulls equal): the last by `order`, ascending."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def unify(frames: Sequence[DataFrame], key: Sequence[str] = DEDUP_KEY,
          row_order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Union the sources in rank order, then keep the last row per key."""
    return keep_last(union_sources(frames), key, (SOURCE_RANK,) + tuple(row_order))
