"""Conform one raw export to silver: header harmonisation, cleaning, and the price check.

The steps run in one projection and one filter per output, with no shuffle, so a source of
any size streams through a single stage.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import customer_key, is_guest, is_return, is_valid_price
from ledgerlake.functions.text import clean_description, clean_stock_code
from ledgerlake.functions.timeparse import parse_utc_timestamp

# Raw header spellings and the silver column each becomes. Headers are case-sensitive.
# `Customer_ID` is the Parquet-safe spelling of `Customer ID`.
HEADER_ALIASES: Mapping[str, str] = {
    "InvoiceNo": "invoice_no",
    "Invoice": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "Price": "unit_price",
    "CustomerID": "customer_id",
    "Customer ID": "customer_id",
    "Customer_ID": "customer_id",
    "Country": "country",
}

SILVER_COLUMNS = (
    "invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
    "customer_id", "country", "is_guest_customer", "is_return", "source_dataset",
)
REJECT_COLUMNS = SILVER_COLUMNS + ("rejection_reason", "rejection_date")

# Reason recorded for every rejected line, null and NaN prices included.
REJECTION_REASON = "Precio unitario menor o igual a cero"

_RAW_FIELDS = ("invoice_no", "stock_code", "description", "quantity", "invoice_date",
               "unit_price", "customer_id", "country")


def is_technical(name: str) -> bool:
    """Technical columns (row order, lineage) start with an underscore and pass through."""
    return name.startswith("_")


def harmonize_columns(df: DataFrame, aliases: Mapping[str, str] = HEADER_ALIASES,
                      drop: tuple[str, ...] = ("index",)) -> DataFrame:
    """Rename known headers to silver names, lower-case the rest, and drop `index`.

    Technical columns keep their names. Two headers mapping to one name is an error.
    """
    names = []
    for name in df.columns:
        if is_technical(name):
            names.append(name)
        else:
            names.append(aliases.get(name, name.lower()))
    seen = [n for n in names if names.count(n) > 1]
    if seen:
        raise ValueError(f"Headers {df.columns} map to repeated columns {sorted(set(seen))}")
    out = df.toDF(*names)
    for name in drop:
        if name in out.columns:
            out = out.drop(name)
    return out


def clean_lines(df: DataFrame, source_name: str, strict_dates: bool = True,
                null_description: str | None = None) -> DataFrame:
    """Cleaned silver columns of a harmonised export, plus its extra and technical columns.

    Absent raw fields come through as nulls. An unparseable invoice time stops the job. With
    `null_description` (for example 'NONE'), a null description becomes that text instead of
    staying null, as older text conversions did.
    """
    present = set(df.columns)

    def raw(name: str, dtype: str) -> Column:
        return F.col(f"`{name}`") if name in present else F.lit(None).cast(dtype)

    cust = raw("customer_id", "double")
    qty = raw("quantity", "long").cast("long")
    cleaned = [
        raw("invoice_no", "string").cast("string").alias("invoice_no"),
        clean_stock_code(raw("stock_code", "string")).alias("stock_code"),
        clean_description(raw("description", "string"), null_description).alias("description"),
        qty.alias("quantity"),
        parse_utc_timestamp(raw("invoice_date", "string"), strict=strict_dates).alias("invoice_date"),
        raw("unit_price", "double").cast("double").alias("unit_price"),
        customer_key(cust).alias("customer_id"),
        raw("country", "string").cast("string").alias("country"),
        is_guest(cust).alias("is_guest_customer"),
        is_return(qty).alias("is_return"),
        F.lit(source_name).alias("source_dataset"),
    ]
    extras = [F.col(f"`{c}`") for c in df.columns if c not in _RAW_FIELDS]
    return df.select(*cleaned, *extras)


def split_valid(cleaned: DataFrame, run_time: dt.datetime | None = None,
                reason: str = REJECTION_REASON) -> tuple[DataFrame, DataFrame]:
    """Split cleaned lines into valid ones (price above 0) and the exact complement.

    Rejects get the fixed reason and one run time for the whole call; without a run time the
    query's current timestamp is used.
    """
    ok = is_valid_price(F.col("unit_price"))
    when = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    valid = cleaned.where(ok)
    rejected = cleaned.where(~ok).withColumns(
        {"rejection_reason": F.lit(reason), "rejection_date": when})
    return valid, rejected


def conform_source(df: DataFrame, source_name: str, run_time: dt.datetime | None = None,
                   aliases: Mapping[str, str] = HEADER_ALIASES, strict_dates: bool = True,
                   null_description: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Harmonise, clean and check one raw export; returns (valid, rejected) lines."""
    cleaned = clean_lines(harmonize_columns(df, aliases), source_name, strict_dates, null_description)
    return split_valid(cleaned, run_time)


def silver_view(df: DataFrame, columns: tuple[str, ...] = SILVER_COLUMNS) -> DataFrame:
    """The published columns of silver lines, technical columns left out."""
    return df.select(*columns)
