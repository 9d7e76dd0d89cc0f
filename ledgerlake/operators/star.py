"""The gold star schema: the sales fact and the product and customer dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.categories import CATEGORY_RULES, DEFAULT_CATEGORY, categorize
from ledgerlake.functions.numeric import GUEST_ID

FACT_COLUMNS = ("invoice_no", "stock_code", "customer_id", "date_id", "exact_timestamp",
                "country", "quantity", "unit_price", "gross_revenue", "is_return",
                "source_dataset")


def fact_sales(silver: DataFrame, *extra: Column) -> DataFrame:
    """One row per silver line with its UTC date and signed revenue (net despite its name).

    A projection only: no shuffle.
    """
    return silver.select(
        "invoice_no", "stock_code", "customer_id",
        F.to_date("invoice_date").alias("date_id"),
        F.col("invoice_date").alias("exact_timestamp"),
        "country", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("gross_revenue"),
        "is_return", "source_dataset", *extra,
    )


def canonical_description(silver: DataFrame) -> DataFrame:
    """One description per code: the greatest non-null one by code-point order."""
    return silver.groupBy("stock_code").agg(F.max("description").alias("description"))


def dim_products(silver: DataFrame, rules=CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> DataFrame:
    """One row per code with its description, keyword category, provider country and flag."""
    return canonical_description(silver).select(
        "stock_code", "description",
        categorize(F.col("description"), rules, default).alias("category"),
        F.lit("Global").alias("provider_country"),
        F.lit(True).alias("is_active"),
    )


def dim_customers(silver: DataFrame) -> DataFrame:
    """Distinct customers with their guest flag; all guests share id -1."""
    return (silver.select("customer_id", "is_guest_customer").distinct()
            .withColumn("customer_type",
                        F.when(F.col("is_guest_customer"), F.lit("Guest"))
                        .otherwise(F.lit("Registered"))))


def typed_sales(silver: DataFrame) -> DataFrame:
    """fact_sales with each line's customer_type, so that reports by type need no customer join."""
    kind = F.when(F.col("is_guest_customer"), F.lit("Guest")).otherwise(F.lit("Registered"))
    return fact_sales(silver, kind.alias("customer_type"))


def latest_valid_description(silver: DataFrame) -> DataFrame:
    """Per code, its most recent non-empty description; ties go to the greatest text.

    Codes without any such description keep a row with a null description.
    """
    usable = F.when(F.col("description") != "", F.col("description"))
    order = F.when(usable.isNotNull(),
                   F.struct(F.col("invoice_date").alias("t"), usable.alias("description")))
    return (silver.groupBy("stock_code")
            .agg(F.max(order).alias("_best"))
            .select("stock_code", F.col("_best.description").alias("description")))


__all__ = ["GUEST_ID", "FACT_COLUMNS", "fact_sales", "canonical_description", "dim_products",
           "dim_customers", "typed_sales", "latest_valid_description"]
