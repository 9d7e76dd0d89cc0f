"""Load sales exports day by day into one lasting set of silver and gold tables.

A load takes the days of an export that the load log doesn't list yet, or lists with an earlier issue,
and replaces them: in silver, in the reject log, in the sales fact, and in one small table each of the
products and customers seen on a day, from which the dimensions are made. Each table keeps its sources
apart, so a load rewrites only lines of its own source; of preferred sources it reads the keys, to which
its lines yield. It reads only those days and these small tables, and logs the days last. A stopped load is simply run again: it writes the same
tables under the same version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_sum
from ledgerlake.functions.numeric import is_valid_price
from ledgerlake.operators import star
from ledgerlake.operators.conform import REJECT_COLUMNS, SILVER_COLUMNS, clean_lines, harmonize_columns, split_valid
from ledgerlake.operators.dedup import DEDUP_KEY, ROW_ORDER, SOURCE_RANK
from ledgerlake.plans.gold import SOURCE_ORDER
from ledgerlake.sinks.daily import DAY, SourceTables, last_lines
from ledgerlake.sinks.tables import Warehouse, path_exists

SILVER_SCHEMA = ("invoice_no string, stock_code string, description string, quantity bigint, invoice_date timestamp, "
                 "unit_price double, customer_id bigint, country string, is_guest_customer boolean, is_return boolean, "
                 "source_dataset string, _row_seq bigint, _source_rank int, date_id date")
FACT_SCHEMA = ("invoice_no string, stock_code string, customer_id bigint, date_id date, exact_timestamp timestamp, "
               "country string, quantity bigint, unit_price double, gross_revenue double, is_return boolean, "
               "source_dataset string")
REJECT_SCHEMA = ("invoice_no string, stock_code string, description string, quantity bigint, invoice_date timestamp, "
                 "unit_price double, customer_id bigint, country string, is_guest_customer boolean, is_return boolean, "
                 "source_dataset string, rejection_reason string, rejection_date timestamp, date_id date")
LOG_SCHEMA = ("source_dataset string, date_id date, issue int, n_read bigint, n_rejected bigint, n_new bigint, n_known bigint, "
              "net_revenue_new double, version bigint")
CHANGE_SCHEMA = "date_id date, n_added bigint, n_withdrawn bigint, n_changed bigint, net_revenue double, version bigint"


def _tables(spark: SparkSession, root: str, name: str, schema: str) -> SourceTables:
    return SourceTables(spark, f"{root}/daily/{name}", schema, SOURCE_ORDER)


def silver_table(spark: SparkSession, root: str) -> SourceTables:
    return _tables(spark, root, "transactions", SILVER_SCHEMA)


def fact_table(spark: SparkSession, root: str) -> SourceTables:
    return _tables(spark, root, "fact_sales", FACT_SCHEMA)


def reject_table(spark: SparkSession, root: str) -> SourceTables:
    return _tables(spark, root, "rejected_lines", REJECT_SCHEMA)


def day_products(spark: SparkSession, root: str) -> SourceTables:
    """The codes of each day with their greatest description, from which dim_products is made."""
    return _tables(spark, root, "day_products", "date_id date, stock_code string, description string")


def day_customers(spark: SparkSession, root: str) -> SourceTables:
    """The customers of each day, from which dim_customers is made."""
    return _tables(spark, root, "day_customers", "date_id date, customer_id bigint, is_guest_customer boolean")


def _audit(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    path = f"{root}/daily/{name}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per source, loaded day and issue: lines read, rejected, new and known, and the new revenue."""
    return _audit(spark, root, "loads", LOG_SCHEMA)


def issue_changes(spark: SparkSession, root: str) -> DataFrame:
    """One row per day that was issued again: fact lines added, withdrawn and changed, and the day's revenue since."""
    return _audit(spark, root, "changes", CHANGE_SCHEMA)


def _changed_lines(before: DataFrame, after: DataFrame, source: str) -> DataFrame:
    """Per day, how its fact lines differ. Lines match on the dedup key; nulls equal nulls.

    Only lines of `source` are compared, since a new issue leaves the others as they are.
    """
    key = [DAY, "invoice_no", "stock_code", "customer_id", "exact_timestamp", "quantity"]
    value = F.struct("country", "unit_price")
    sides = before.withColumn("side", F.lit(0)).unionByName(after.withColumn("side", F.lit(1))).where(F.col("source_dataset") == source)
    lines = sides.groupBy(*key).agg(*[F.max(F.when(F.col("side") == i, value)).alias(name) for i, name in enumerate(("old", "new"))])
    changes = lines.groupBy(DAY).agg(
        F.count_if(F.col("old").isNull()).alias("n_added"), F.count_if(F.col("new").isNull()).alias("n_withdrawn"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("n_changed"))
    return changes.join(after.groupBy(DAY).agg(exact_sum(F.col("gross_revenue")).alias("net_revenue")), DAY, "full")


def _surviving(lines: DataFrame, source: str, silver: SourceTables, days: Sequence[dt.date | None]) -> DataFrame:
    """The last line per dedup key, without those whose key a preferred source has."""
    for other in SOURCE_ORDER[SOURCE_ORDER.index(source) + 1:]:
        if silver.of[other].has(days):
            keys = silver.of[other].read(days).select(*DEDUP_KEY, SOURCE_RANK, *ROW_ORDER, "source_dataset", DAY)
            lines = lines.unionByName(keys, allowMissingColumns=True)
    return last_lines(lines).where(F.col("source_dataset") == source)


def load_export(spark: SparkSession, root: str, raw: DataFrame, source: str, run_time: dt.datetime | None = None,
                issue: int = 1, days: Sequence[dt.date] = ()) -> None:
    """Load the days of `raw` whose `issue` is not in the load log; days that are change nothing.

    A day is replaced whole: lines of its earlier issue that this one lacks leave every table. `days` names
    days that the issue covers even if it has no lines for them. An issue older than the logged one is
    ignored.

    The history must be loaded before the daily exports, as a line counts as new only if silver lacks it.
    Silver keeps no lines that a preferred source has too, so only the least preferred source can be issued
    again.
    """
    if issue > 1 and SOURCE_ORDER.index(source):
        raise ValueError(f"{source} cannot be issued again, since silver lacks the lines that yielded to it")
    log = load_log(spark, root)
    version = (log.agg(F.max("version")).first()[0] or 0) + 1
    done = {r[0] for r in log.where((F.col("source_dataset") == source) & (F.col("issue") >= issue)).select(DAY).distinct().collect()}
    lines = clean_lines(harmonize_columns(raw), source).withColumn(DAY, F.to_date("invoice_date"))
    read = {r[0]: r[1:] for r in lines.groupBy(DAY).agg(F.count("*"), F.count_if(~is_valid_price(F.col("unit_price")))).collect()}
    covered = [day for day in {*read, *days} if day not in done]
    if not covered:
        return

    # Days are at most a few thousand, so their counts and lists fit on the driver.
    counts = spark.createDataFrame([(day, *read.get(day, (0, 0))) for day in covered], f"{DAY} date, n_read long, n_rejected long")
    lines = lines.join(F.broadcast(counts.select(F.col(DAY).alias("_day"))), F.col(DAY).eqNullSafe(F.col("_day")), "left_semi")
    valid, rejected = split_valid(lines, run_time)
    rejects, silver = reject_table(spark, root), silver_table(spark, root)
    rejects.unlist(version)
    silver.unlist(version)
    rejects.of[source].write(rejected.select(*REJECT_COLUMNS, DAY), covered, version)
    rank = SOURCE_ORDER.index(source)
    found = {source: valid.select(*SILVER_COLUMNS, *ROW_ORDER, F.lit(rank).alias(SOURCE_RANK), DAY)}
    # Stored lines of less preferred sources may now have to yield.
    found |= {s: silver.of[s].read(covered) for s in reversed(SOURCE_ORDER[:rank]) if silver.of[s].has(covered)}
    for name, ranked in found.items():
        silver.of[name].write(_surviving(ranked, name, silver, covered), covered, version, dealt=True)

    fact, products, customers = fact_table(spark, root), day_products(spark, root), day_customers(spark, root)
    for table in (fact, products, customers):
        table.unlist(version)
    for name in found:
        kept = silver.of[name].read(covered)
        fact.of[name].write(star.fact_sales(kept), covered, version, dealt=True)
        products.of[name].write(kept.groupBy(DAY, "stock_code").agg(F.max("description").alias("description")), covered, version, dealt=True)
        customers.of[name].write(kept.select(DAY, "customer_id", "is_guest_customer").distinct(), covered, version, dealt=True)
    wh = Warehouse(spark, root)
    wh.write(star.dim_products(products.read()), "gold", "dim_products")
    wh.write(star.dim_customers(customers.read()), "gold", "dim_customers")

    if issue > 1:
        _changed_lines(fact.of[source].read(covered, version), fact.read(covered), source).join(counts.select(DAY), DAY, "right") \
            .select(DAY, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_added", "n_withdrawn", "n_changed", "net_revenue")]) \
            .coalesce(1).write.mode("overwrite").parquet(f"{root}/daily/changes/version={version}")
    # Silver keeps a line of this source only where no preferred source has its key.
    new = silver.of[source].read(covered).groupBy(F.col(DAY).alias("_day")).agg(
        F.count("*").alias("_new"), exact_sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"))
    n_new = F.coalesce("_new", F.lit(0))
    counts.join(new, F.col(DAY).eqNullSafe(F.col("_day")), "left").select(
        F.lit(source).alias("source_dataset"), DAY, F.lit(issue).alias("issue"), "n_read", "n_rejected", n_new.alias("n_new"),
        (F.col("n_read") - F.col("n_rejected") - n_new).alias("n_known"),
        F.coalesce("_revenue", F.lit(0.0)).alias("net_revenue_new"),
    ).coalesce(1).write.mode("overwrite").parquet(f"{root}/daily/loads/version={version}")
