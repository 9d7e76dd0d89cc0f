"""Bronze to silver to gold, as one lazy plan over the two exports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import star
from ledgerlake.operators.conform import (SILVER_COLUMNS, clean_lines, conform_source,
                                         harmonize_columns)
from ledgerlake.operators.dedup import unify
from ledgerlake.session import ensure_utc
from ledgerlake.sources.tables import ECOMMERCE, RETAIL, read_table

# Source order for keep-last: later sources win, so the retail copy of a line survives.
SOURCE_ORDER = (ECOMMERCE, RETAIL)


@dataclass(frozen=True)
class Conformed:
    """Valid and rejected lines of each source, in source order."""
    valid: dict[str, DataFrame]
    rejected: dict[str, DataFrame]


@dataclass(frozen=True)
class Gold:
    fact: DataFrame
    products: DataFrame
    customers: DataFrame


def read_bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    ensure_utc(spark)
    return {name: read_table(spark, folder, name) for name in SOURCE_ORDER}


def conform_all(bronze: dict[str, DataFrame], run_time: dt.datetime | None = None) -> Conformed:
    valid, rejected = {}, {}
    for name in SOURCE_ORDER:
        valid[name], rejected[name] = conform_source(bronze[name], name, run_time)
    return Conformed(valid, rejected)


def clean_all(bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Cleaned lines of each source before the price check."""
    return {name: clean_lines(harmonize_columns(bronze[name]), name) for name in SOURCE_ORDER}


def unify_silver(valid: dict[str, DataFrame], row_order=("_row_seq",)) -> DataFrame:
    """Both sources' valid lines, one per dedup key; the published silver columns."""
    merged = unify([valid[name] for name in SOURCE_ORDER], row_order=row_order)
    return merged.select(*SILVER_COLUMNS)


def gold_from_silver(silver: DataFrame) -> Gold:
    return Gold(star.fact_sales(silver), star.dim_products(silver), star.dim_customers(silver))


def silver_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return unify_silver(conform_all(read_bronze(spark, folder)).valid)


def gold_from_tables(spark: SparkSession, folder: str) -> Gold:
    return gold_from_silver(silver_from_tables(spark, folder))
