"""Checks of the star schema before it is published, and its publication."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import GUEST_ID, is_valid_price
from ledgerlake.functions.text import has_text
from ledgerlake.sinks.tables import Warehouse

LINE_KEY = ("invoice_no", "stock_code", "customer_id", "exact_timestamp", "quantity")


def _result(name: str, blocking: bool, counts: DataFrame, checked: Column, failed: Column) -> DataFrame:
    count = [F.coalesce(c, F.lit(0)).cast("long") for c in (checked, failed)]
    return counts.agg(count[0].alias("n_checked"), count[1].alias("n_failed")).select(
        F.lit(name).alias("check_name"), F.lit(blocking).alias("blocking"), "n_checked", "n_failed")


def _unique(name: str, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows beyond the first of each key; nulls are equal."""
    per = table.groupBy(*key).agg(F.count("*").alias("n"))
    return _result(name, True, per, F.sum("n"), F.sum(F.col("n") - 1))


def _known(name: str, fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Fact rows without a dimension row; lines are counted per key first, so a hot key is one row."""
    per = fact.groupBy(F.col(key).alias("k")).agg(F.count("*").alias("n"))
    known = dimension.select(F.col(key).alias("d"), F.lit(True).alias("known")).distinct()
    joined = per.join(known, F.col("k").eqNullSafe(F.col("d")), "left")
    return _result(name, True, joined, F.sum("n"), F.sum(F.when(F.col("known").isNull(), F.col("n"))))


def _rows(name: str, blocking: bool, table: DataFrame, fails: Column) -> DataFrame:
    return _result(name, blocking, table, F.count("*"), F.count_if(fails))


def gold_checks(fact: DataFrame, products: DataFrame, customers: DataFrame, inconsistent: DataFrame) -> DataFrame:
    """One row per check: check_name, blocking, and how many rows were checked and failed.

    `inconsistent` lists the stock codes with several descriptions.
    """
    several = products.join(inconsistent.select("stock_code", F.lit(True).alias("several")), "stock_code", "left")
    checks = [
        _unique("line_unique", fact, LINE_KEY),
        _unique("product_unique", products, ["stock_code"]),
        _unique("customer_unique", customers, ["customer_id"]),
        _known("product_known", fact, products, "stock_code"),
        _known("customer_known", fact, customers, "customer_id"),
        _rows("price_positive", True, fact, ~is_valid_price(F.col("unit_price"))),
        _rows("customer_identified", False, fact, F.col("customer_id") == GUEST_ID),
        _rows("product_described", False, products, ~has_text(F.col("description"))),
        _rows("description_consistent", False, several, F.col("several").isNotNull()),
    ]
    out = checks[0]
    for check in checks[1:]:
        out = out.unionByName(check)
    return out


def blocking_failures(checks: DataFrame) -> list[str]:
    """The names of the failed checks that forbid publication."""
    return sorted(r[0] for r in checks.where("blocking AND n_failed > 0").select("check_name").collect())


def publish(wh: Warehouse, tables: dict[str, DataFrame], checks: DataFrame) -> bool:
    """Publish the gold tables if no blocking check failed; returns whether it did.

    They become current in one step, so readers see either all of the new version or all of the previous one.
    """
    if blocking_failures(checks):
        return False
    for name, table in tables.items():
        wh.stage(table, "gold", name)
    wh.publish("gold", list(tables))
    return True
