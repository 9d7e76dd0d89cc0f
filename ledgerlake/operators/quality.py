"""Data-quality checks over the raw exports, silver lines and the reject log."""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import is_valid_price, price_class
from ledgerlake.functions.text import clean_stock_code, fold_country, has_text
from ledgerlake.functions.timeparse import parse_utc_timestamp
from ledgerlake.operators.conform import harmonize_columns
from ledgerlake.operators.dedup import DEDUP_KEY, SOURCE_RANK, union_sources

# Rows per block of the running maximum in `late_arrivals`; each block is one window task.
ROWS_PER_BLOCK = 1 << 20
# Most blocks: their bounds and maxima pass through the driver, so their count is bounded; beyond
# it the blocks grow instead (the window spills to disk).
MAX_BLOCKS = 10_000


def with_blocks(df: DataFrame, order: str, rows_per_block: int) -> DataFrame:
    """Add `_block`, which rises with `order` and takes about `rows_per_block` rows per value."""
    n_blocks = min(MAX_BLOCKS, max(1, -(-df.count() // rows_per_block)))
    cuts = df.approxQuantile(order, [i / n_blocks for i in range(1, n_blocks)], 0.25 / n_blocks) if n_blocks > 1 else []
    if cuts:
        splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
        return Bucketizer(splits=splits, inputCol=order, outputCol="_block", handleInvalid="skip").transform(df)
    return df.where(F.col(order).isNotNull()).withColumn("_block", F.lit(0.0))


def running_max_before(df: DataFrame, order: str, value: str, out: str,
                       rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add `out` = max of `value` over rows whose `order` is strictly smaller.

    A running maximum over a global order, computed without an unpartitioned window: rows
    are cut into blocks of about `rows_per_block` at approximate quantiles of `order`; each block
    takes its own running maximum in one task, and a small table of per-block maxima (one row per
    block) carries the maximum of all earlier blocks into it. Rows with equal `order` share a block.
    `order` must be numeric; rows where it is null are left out.
    """
    blocked = with_blocks(df, order, rows_per_block)
    inside = Window.partitionBy("_block").orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_in_block", F.max(value).over(inside))
    per_block = blocked.groupBy("_block").agg(F.max(value).alias("_block_max"))
    # One row per block, at most MAX_BLOCKS: the unpartitioned window over it and its
    # broadcast stay small.
    earlier = per_block.withColumn(
        "_before_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)))
    joined = blocked.join(F.broadcast(earlier.select("_block", "_before_block")), "_block")
    # greatest() skips nulls: the first block has no earlier block, the first row no earlier row.
    return joined.withColumn(out, F.greatest("_in_block", "_before_block")) \
        .drop("_block", "_in_block", "_before_block")


def late_arrivals(raw: DataFrame, table_name: str, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Rows written after a row with a later invoice time (out of time order in the export)."""
    h = harmonize_columns(raw)
    lines = h.select("_row_seq", parse_utc_timestamp(F.col("invoice_date")).alias("invoice_date"))
    with_max = running_max_before(lines, "_row_seq", "invoice_date", "max_earlier_date", rows_per_block)
    return (with_max.where(F.col("max_earlier_date") > F.col("invoice_date"))
            .select(F.lit(table_name).alias("table_name"), "_row_seq", "invoice_date",
                    "max_earlier_date",
                    (F.unix_seconds("max_earlier_date") - F.unix_seconds("invoice_date"))
                    .cast("long").alias("lag_seconds")))


def invoice_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, country or invoice time."""
    agg = silver.groupBy("invoice_no").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_distinct("country").alias("n_countries"),
        F.count_distinct("invoice_date").alias("n_times"))
    return agg.where((F.col("n_customers") > 1) | (F.col("n_countries") > 1) | (F.col("n_times") > 1))


def _spelling_counts(values: DataFrame, raw: str, folded) -> DataFrame:
    """Per folded form: distinct raw spellings (a null counts as one) and rows."""
    per = values.groupBy(folded.alias("_folded"), F.col(raw).alias("_raw")).agg(F.count("*").alias("_n"))
    return per.groupBy("_folded").agg(F.count("*").alias("n_spellings"),
                                      F.sum("_n").cast("long").alias("n_rows"))


def country_variants(raws: Sequence[DataFrame]) -> DataFrame:
    """Country names that differ only in case or surrounding white space."""
    countries = None
    for raw in raws:
        part = harmonize_columns(raw).select("country")
        countries = part if countries is None else countries.unionAll(part)
    out = _spelling_counts(countries, "country", fold_country(F.col("country")))
    return out.where(F.col("n_spellings") > 1).select(
        F.col("_folded").alias("country_folded"), "n_spellings", "n_rows")


def stock_code_collisions(raws: Sequence[DataFrame]) -> DataFrame:
    """Cleaned product codes reached from more than one raw spelling (null is a spelling)."""
    codes = None
    for raw in raws:
        part = harmonize_columns(raw).select("stock_code")
        codes = part if codes is None else codes.unionAll(part)
    out = _spelling_counts(codes, "stock_code", clean_stock_code(F.col("stock_code")))
    return out.where(F.col("n_spellings") > 1).select(
        F.col("_folded").alias("stock_code"), "n_spellings", "n_rows")


def source_overlap(valid: Sequence[DataFrame], names: Sequence[str],
                   key: Sequence[str] = DEDUP_KEY) -> DataFrame:
    """Per pattern of sources holding a dedup key: the number of keys and of their rows."""
    if list(names) != ["ecommerce_data", "online_retail"]:
        raise ValueError("source_overlap reports the ecommerce and retail exports")
    merged = union_sources([v.select(*key) for v in valid])
    per_key = merged.groupBy(*key).agg(
        F.max(F.col(SOURCE_RANK) == 0).alias("in_ecommerce"),
        F.max(F.col(SOURCE_RANK) == 1).alias("in_retail"),
        F.count("*").alias("_n"))
    return per_key.groupBy("in_ecommerce", "in_retail").agg(
        F.count("*").alias("n_keys"), F.sum("_n").cast("long").alias("n_rows"))


def duplicate_price_conflicts(valid: Sequence[DataFrame], key: Sequence[str] = DEDUP_KEY,
                              row_order: str = "_row_seq") -> DataFrame:
    """Dedup keys whose copies disagree on price, with the price keep-last retains."""
    merged = union_sources([v.select(*key, "unit_price", row_order) for v in valid])
    agg = merged.groupBy(*key).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("unit_price").alias("n_prices"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.max_by("unit_price", F.struct(F.col(SOURCE_RANK), F.col(row_order))).alias("kept_price"))
    return agg.where(F.col("n_prices") > 1)


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines and distinct invoices per source and kind of bad price."""
    return (rejects.withColumn("price_class", price_class(F.col("unit_price")))
            .groupBy("source_dataset", "price_class")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("invoice_no").alias("n_invoices")))


LOG_AUDIT_COLUMNS = ("rejection_date", "batch_id")


def reject_log_repeats(log: DataFrame) -> DataFrame:
    """Per batch: rows, distinct lines, repeats, and lines already logged by an earlier batch.

    A line is a log row without its audit columns; nulls compare equal. The window partitions
    by the whole line, so each partition holds one line's batches.
    """
    line_cols = [c for c in log.columns if c not in LOG_AUDIT_COLUMNS]
    per_batch = log.groupBy(*line_cols, "batch_id").agg(F.count("*").alias("_n"))
    first_seen = F.min("batch_id").over(Window.partitionBy(*line_cols))
    flagged = per_batch.withColumn("_seen_before", F.col("batch_id") > first_seen)
    agg = flagged.groupBy("batch_id").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count("*").alias("n_lines"),
        F.count_if("_seen_before").alias("n_seen_before"))
    return agg.select("batch_id", "n_rows", "n_lines",
                      (F.col("n_rows") - F.col("n_lines")).alias("n_repeats"), "n_seen_before")


def reject_log_compaction(log: DataFrame) -> DataFrame:
    """One row per rejected line with the first and last batch that logged it.

    A line is a log row without its audit columns; nulls compare equal, and so do NaNs.
    """
    line_cols = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id",
                 "country", "is_guest_customer", "is_return", "source_dataset", "rejection_reason"]
    return log.groupBy(*line_cols).agg(F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"))


def inconsistent_descriptions(silver: DataFrame) -> DataFrame:
    """Codes with more than one distinct non-empty description."""
    agg = (silver.where(has_text(F.col("description")))
           .groupBy("stock_code").agg(F.count_distinct("description").alias("n_descriptions")))
    return agg.where(F.col("n_descriptions") > 1)


def duplicate_counts(raw: DataFrame, table_name: str, scopes: dict[str, Sequence[str]]) -> DataFrame:
    """Per scope (a set of columns): rows, distinct combinations and repeated rows.

    Grouping compares nulls as equal and NaN as equal to NaN.
    """
    out = None
    for scope, cols in scopes.items():
        per = raw.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count("*").alias("_n"))
        part = per.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
                       F.count("*").alias("n_distinct")) \
            .select(F.lit(table_name).alias("table_name"), F.lit(scope).alias("scope"), "n_rows",
                    "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"))
        out = part if out is None else out.unionByName(part)
    return out


def audit_counts(cleaned: dict[str, DataFrame], silver: DataFrame) -> DataFrame:
    """Rows read, valid and rejected per source, and before and after dedup, as one table.

    `cleaned` maps each source to its cleaned lines before the price check.
    """
    per_source = None
    for name, df in cleaned.items():
        ok = is_valid_price(F.col("unit_price"))
        part = df.agg(F.count("*").alias("read"), F.count_if(ok).alias("valid"),
                      F.count_if(~ok).alias("rejected")).withColumn("source_dataset", F.lit(name))
        per_source = part if per_source is None else per_source.unionByName(part)
    long = per_source.select(
        "source_dataset",
        F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("n_rows"))
                            for s in ("read", "valid", "rejected")])).alias("_s")) \
        .select("_s.stage", "source_dataset", "_s.n_rows")
    before = per_source.agg(F.sum("valid").cast("long").alias("n_rows")) \
        .select(F.lit("before_dedup").alias("stage"), F.lit("all").alias("source_dataset"), "n_rows")
    after = silver.agg(F.count("*").alias("n_rows")) \
        .select(F.lit("after_dedup").alias("stage"), F.lit("all").alias("source_dataset"), "n_rows")
    return long.unionByName(before).unionByName(after)
