"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

`folder` holds the bronze exports `ecommerce_data.parquet` and `online_retail.parquet`, the
`landing_files.parquet` file listing and the `rejected_history.parquet` reject log. Report jobs
are single lazy plans from the exports to the answer; jobs whose purpose is to build a table
write it under a fresh run folder of the warehouse and return it read back.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import gate, profiling, quality, sequences, star
from ledgerlake.operators.conform import REJECT_COLUMNS, SILVER_COLUMNS
from ledgerlake.plans import gold as gold_plan
from ledgerlake.plans import behavior, daily_load, pipeline, reports
from ledgerlake.session import ensure_utc, new_run_folder
from ledgerlake.sinks import jdbc
from ledgerlake.sinks.tables import RejectLog, Warehouse
from ledgerlake.sources import csv_folder, landing
from ledgerlake.streaming import bronze_ingest, monthly_sales, silver_merge
from ledgerlake.streaming import sources as stream_sources
from ledgerlake.sources.tables import ECOMMERCE, LANDING, REJECT_HISTORY, RETAIL, read_table

# Batch parameters of the run the jobs reproduce: its id and its UTC run time.
BATCH_ID = "b20111209"
RUN_TIME = dt.datetime(2011, 12, 10, 6, 0, 0, tzinfo=dt.timezone.utc)

STAGING = {ECOMMERCE: "stg_ecommerce", RETAIL: "stg_retail"}


def _gold(spark: SparkSession, folder: str) -> gold_plan.Gold:
    return gold_plan.gold_from_tables(spark, folder)


# ---------------------------------------------------------------- reports over gold

def monthly_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_net_sales(_gold(spark, folder).fact)


def _product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fact-to-product rollup straight from silver: one deduplication, no join."""
    return reports.product_lines_from_silver(gold_plan.silver_from_tables(spark, folder))


def category_revenue_returns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_revenue_returns(None, None, lines=_product_lines(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_revenue(None, None, lines=_product_lines(spark, folder))


def top_products_by_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_return_rate(None, None, lines=_product_lines(spark, folder))


def country_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_tickets(_gold(spark, folder).fact)


def country_tickets_all(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_tickets(_gold(spark, folder).fact, k=None)


def approx_country_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_country_tickets(_gold(spark, folder).fact)


def customer_type_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_type_behavior(star.typed_sales(gold_plan.silver_from_tables(spark, folder)))


def undescribed_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.undescribed_products(None, None, lines=_product_lines(spark, folder))


def undescribed_products_all(spark: SparkSession, folder: str) -> DataFrame:
    return reports.undescribed_products(None, None, k=None, lines=_product_lines(spark, folder))


def unique_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unique_product_codes(_gold(spark, folder).products)


def monthly_category_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_category_net_sales_from_silver(gold_plan.silver_from_tables(spark, folder))


def country_monthly_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_monthly_net_sales(_gold(spark, folder).fact)


def monthly_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_return_rate(_gold(spark, folder).fact)


def country_monthly_return_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_monthly_return_value(_gold(spark, folder).fact)


def daily_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_net_sales(_gold(spark, folder).fact)


def customer_type_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_type_monthly(star.typed_sales(gold_plan.silver_from_tables(spark, folder)))


def category_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_product_counts_from_lines(_product_lines(spark, folder))


def country_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.country_return_rates(_gold(spark, folder).fact)


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_revenue(_gold(spark, folder).fact)


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.invoice_totals(_gold(spark, folder).fact)


def daily_product_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_product_net_revenue(_gold(spark, folder).fact)


def guest_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return reports.guest_share_by_country(_gold(spark, folder).fact)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohorts(_gold(spark, folder).fact)


def monthly_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    valid = gold_plan.conform_all(gold_plan.read_bronze(spark, folder)).valid
    return reports.monthly_source_coverage(valid[ECOMMERCE], valid[RETAIL])


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Registered customers scored by how recently, how often and for how much they buy."""
    wh, _ = _run(spark, "customer_rfm")
    wh.write(behavior.customer_activity(_gold(spark, folder).fact), "gold", "customer_activity")
    return behavior.customer_rfm(wh.read("gold", "customer_activity"))


def returned_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Registered customers' returns with the purchase that each follows."""
    return behavior.returned_purchases(_gold(spark, folder).fact)


def cohort_return_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's purchases that came back, by months since the purchase."""
    return behavior.cohort_return_share(_gold(spark, folder).fact)


def monthly_revenue_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why net sales changed from month to month."""
    return reports.monthly_revenue_drivers(_gold(spark, folder).fact)


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Products that at least one percent of all baskets hold together."""
    wh, _ = _run(spark, "product_affinity")
    wh.write(behavior.baskets(_gold(spark, folder).fact), "gold", "baskets")
    return behavior.product_affinity(wh.read("gold", "baskets"))


def latest_valid_description(spark: SparkSession, folder: str) -> DataFrame:
    return star.latest_valid_description(gold_plan.silver_from_tables(spark, folder))


# ---------------------------------------------------------------- table-building jobs

def _transform(spark: SparkSession, folder: str, source: str, wh: Warehouse,
               log: RejectLog) -> DataFrame:
    """Conform one source: replace its staging table, replace its rejects in this batch."""
    bronze = gold_plan.read_bronze(spark, folder)
    valid, rejected = gold_plan.conform_source(bronze[source], source, RUN_TIME)
    wh.write(valid.select(*SILVER_COLUMNS, "_row_seq"), "silver", STAGING[source])
    log.write_source(rejected, BATCH_ID, source)
    return wh.read("silver", STAGING[source])


def _run(spark: SparkSession, label: str) -> tuple[Warehouse, RejectLog]:
    ensure_utc(spark)
    wh = Warehouse(spark, new_run_folder(spark, label))
    return wh, RejectLog(spark, wh.path("silver", "rejected_log"))


def transform_ecommerce(spark: SparkSession, folder: str) -> DataFrame:
    wh, log = _run(spark, "transform_ecommerce")
    return _transform(spark, folder, ECOMMERCE, wh, log).select(*SILVER_COLUMNS)


def transform_retail(spark: SparkSession, folder: str) -> DataFrame:
    wh, log = _run(spark, "transform_retail")
    return _transform(spark, folder, RETAIL, wh, log).select(*SILVER_COLUMNS)


def _unify(spark: SparkSession, folder: str, wh: Warehouse, log: RejectLog) -> DataFrame:
    staged = {s: _transform(spark, folder, s, wh, log) for s in gold_plan.SOURCE_ORDER}
    silver = gold_plan.unify_silver(staged)
    wh.write(silver, "silver", "transactions")
    for s in gold_plan.SOURCE_ORDER:
        wh.drop("silver", STAGING[s])
    return wh.read("silver", "transactions")


def unify_silver(spark: SparkSession, folder: str) -> DataFrame:
    wh, log = _run(spark, "unify_silver")
    return _unify(spark, folder, wh, log)


def _gold_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    wh, log = _run(spark, name)
    silver = _unify(spark, folder, wh, log)
    build = {"fact_sales": star.fact_sales, "dim_products": star.dim_products,
             "dim_customers": star.dim_customers}[name]
    wh.write(build(silver), "gold", name)
    return wh.read("gold", name)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "fact_sales")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "dim_products")


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "dim_customers")


def gold_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check a new star schema and publish it only if every blocking check passes."""
    wh, log = _run(spark, "gold_quality_gate")
    silver = _unify(spark, folder, wh, log)
    built = gold_plan.gold_from_silver(silver)
    wh.write(gate.gold_checks(built.fact, built.products, built.customers, quality.inconsistent_descriptions(silver)),
             "audit", "gold_checks")
    checks = wh.read("audit", "gold_checks")
    gate.publish(wh, {"fact_sales": built.fact, "dim_products": built.products, "dim_customers": built.customers}, checks)
    return checks


def daily_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the retail history, then the ecommerce export's days that are not loaded yet; one row per day.

    All outstanding days go into one load, so a backlog costs no more jobs than a single day.
    """
    ensure_utc(spark)
    root = new_run_folder(spark, "daily_sales_load")
    for source in (RETAIL, ECOMMERCE):
        daily_load.load_export(spark, root, read_table(spark, folder, source), source, RUN_TIME)
    return daily_load.load_log(spark, root).where(F.col("source_dataset") == ECOMMERCE) \
        .drop("source_dataset", "issue", "version")


def reissued_days_load(spark: SparkSession, history: DataFrame, issues: list[DataFrame]) -> DataFrame:
    """Load the retail history and each issue of the daily exports in turn; what the last one changed per day.

    Every issue covers all days that an earlier one has.
    """
    ensure_utc(spark)
    root = new_run_folder(spark, "reissued_days_load")
    daily_load.load_export(spark, root, history, RETAIL, RUN_TIME)
    for number, issue in enumerate(issues, 1):
        known = daily_load.load_log(spark, root).where(F.col("source_dataset") == ECOMMERCE).select("date_id").distinct()
        daily_load.load_export(spark, root, issue, ECOMMERCE, RUN_TIME, number, [r[0] for r in known.collect()])
    last = F.broadcast(daily_load.load_log(spark, root).where(F.col("issue") == len(issues)).select("version").distinct())
    return daily_load.issue_changes(spark, root).join(last, "version", "left_semi").drop("version")


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Both sources' rejected lines, cleaned as silver, with reason, run time and batch id."""
    conformed = gold_plan.conform_all(gold_plan.read_bronze(spark, folder), RUN_TIME)
    parts = [conformed.rejected[s].select(*REJECT_COLUMNS) for s in gold_plan.SOURCE_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("batch_id", F.lit(BATCH_ID))


def sink_reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """The reject log after this batch: history of other batches, plus this batch's rejects."""
    wh, log = _run(spark, "sink_reject_log")
    log.seed(read_table(spark, folder, REJECT_HISTORY))
    log.write_batch(quarantine_rejects(spark, folder), BATCH_ID)
    return log.read()


# ---------------------------------------------------------------- data-quality checks

def _bronze(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return gold_plan.read_bronze(spark, folder)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    return quality.late_arrivals(b[ECOMMERCE], ECOMMERCE).unionByName(
        quality.late_arrivals(b[RETAIL], RETAIL))


def invoice_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invoice_attribute_conflicts(gold_plan.silver_from_tables(spark, folder))


def country_variants(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    return quality.country_variants([b[s] for s in gold_plan.SOURCE_ORDER])


def stock_code_collisions(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    return quality.stock_code_collisions([b[s] for s in gold_plan.SOURCE_ORDER])


def _valid(spark: SparkSession, folder: str) -> list[DataFrame]:
    c = gold_plan.conform_all(_bronze(spark, folder))
    return [c.valid[s] for s in gold_plan.SOURCE_ORDER]


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return quality.source_overlap(_valid(spark, folder), list(gold_plan.SOURCE_ORDER))


def duplicate_price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_price_conflicts(_valid(spark, folder))


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reject_reason_summary(quarantine_rejects(spark, folder))


def reject_log_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reject_log_repeats(read_table(spark, folder, REJECT_HISTORY))


def reject_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return quality.reject_log_compaction(read_table(spark, folder, REJECT_HISTORY))


def inconsistent_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.inconsistent_descriptions(gold_plan.silver_from_tables(spark, folder))


def audit_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    cleaned = gold_plan.clean_all(b)
    return quality.audit_counts(cleaned, gold_plan.unify_silver(gold_plan.conform_all(b).valid))


# Raw columns of the dedup key in each export, before any cleaning.
RAW_KEY_COLUMNS = {
    ECOMMERCE: ("InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "Quantity"),
    RETAIL: ("Invoice", "StockCode", "Customer_ID", "InvoiceDate", "Quantity"),
}


def profile_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    b = _bronze(spark, folder)
    out = None
    for name in gold_plan.SOURCE_ORDER:
        cols = [c for c in b[name].columns if c not in ("_row_seq", "index")]
        part = quality.duplicate_counts(b[name], name, {"row": cols, "key": RAW_KEY_COLUMNS[name]})
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- bronze profiles

def _each_table(spark: SparkSession, folder: str, fn, *args) -> DataFrame:
    b = _bronze(spark, folder)
    out = None
    for name in gold_plan.SOURCE_ORDER:
        part = fn(b[name], name, *args)
        out = part if out is None else out.unionByName(part)
    return out


def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.profile_shape)


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.profile_nulls).orderBy(
        F.col("null_pct").desc(), "table_name", "column_name")


def profile_dtypes(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.profile_dtypes)


def profile_describe(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.profile_describe)


def approx_profile_describe(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, lambda df, t: profiling.profile_describe(df, t, approximate=True))


def profile_numeric_detail(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.profile_numeric_detail)


def profile_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.profile_histogram)


def profile_text_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.profile_text_lengths)


def profile_value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.profile_value_frequencies)


def profile_column_overview(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.profile_column_overview)


def approx_column_overview(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.approx_column_overview)


def profile_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.profile_alerts)


def profile_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return _each_table(spark, folder, profiling.profile_correlation)


# Numeric columns of each export by role, as the sample reports them.
SAMPLE_ROLES = {
    ECOMMERCE: {"source_index": None, "quantity": "Quantity", "unit_price": "UnitPrice",
                "customer_id": "CustomerID"},
    RETAIL: {"source_index": "index", "quantity": "Quantity", "unit_price": "Price",
             "customer_id": "Customer_ID"},
}
SAMPLE_TYPES = {"source_index": "long", "quantity": "long", "unit_price": "double", "customer_id": "double"}


def profile_numeric_sample(spark: SparkSession, folder: str, n: int = profiling.SAMPLE_ROWS,
                           seed: int = 42) -> DataFrame:
    b = _bronze(spark, folder)
    out = None
    for name in gold_plan.SOURCE_ORDER:
        roles = SAMPLE_ROLES[name]
        cols = [(F.col(f"`{src}`") if src else F.lit(None)).cast(SAMPLE_TYPES[role]).alias(role)
                for role, src in roles.items()]
        part = profiling.seeded_sample(b[name].select("_row_seq", *cols), n, seed) \
            .select(F.lit(name).alias("table_name"), "_row_seq", *roles)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- landing files to bronze

ECOMMERCE_FOLDER = "/landing/ecommerce_data/"
RETAIL_FOLDER = "/landing/online_retail/"
LEGACY_FOLDER = "/landing/legacy_exports/"
EXPORT_FOLDERS = {ECOMMERCE: ECOMMERCE_FOLDER, RETAIL: RETAIL_FOLDER}


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING)


def scan_file_set(spark: SparkSession, folder: str) -> DataFrame:
    files = _files(spark, folder)
    out = None
    for f in (ECOMMERCE_FOLDER, RETAIL_FOLDER, LEGACY_FOLDER):
        part = landing.scan_file_set(files, f)
        out = part if out is None else out.unionByName(part)
    return out


def _export_files(spark: SparkSession, folder: str, ext: str) -> DataFrame:
    files = _files(spark, folder)
    chosen = None
    for f in EXPORT_FOLDERS.values():
        part = landing.loadable_files(files, f).where(F.col("extension") == ext)
        chosen = part if chosen is None else chosen.unionByName(part)
    return landing.with_routing(chosen)


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    files = _export_files(spark, folder, "csv").where(F.col("utf8"))
    return landing.bind_records(landing.csv_records(files))


def scan_csv_encoding_fallback(spark: SparkSession, folder: str) -> DataFrame:
    files = _export_files(spark, folder, "csv").where(~F.col("utf8"))
    return landing.bind_records(landing.csv_records(files))


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    files = _export_files(spark, folder, "xlsx").where(F.col("format") == "workbook")
    return landing.bind_records(landing.workbook_records(files))


def scan_mislabelled_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return landing.route_workbooks(_files(spark, folder), [ECOMMERCE_FOLDER, RETAIL_FOLDER, LEGACY_FOLDER])


def _ingest(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    wh, _ = _run(spark, f"ingest_{dataset}")
    records = landing.load_folder(_files(spark, folder), EXPORT_FOLDERS[dataset])
    wh.write(records, "bronze", dataset)
    return wh.read("bronze", dataset)


def ingest_bronze_ecommerce(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, ECOMMERCE)


def ingest_bronze_retail(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, RETAIL)


def _load_path(wh: Warehouse, path: str, name: str, extra_types: dict[str, str] | None = None) -> DataFrame:
    """Replace a bronze table with all exports in the folder at `path`."""
    made = []

    def store(df: DataFrame, table: str) -> DataFrame:
        wh.write(df, "staging", f"{name}_{table}")
        made.append(f"{name}_{table}")
        return wh.read("staging", made[-1])

    wh.write(csv_folder.load_path(wh.spark, path, store, extra_types), "bronze", name)
    for table in made:
        wh.drop("staging", table)
    return wh.read("bronze", name)


def load_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Replace the bronze table with the exports in the folder at `path`; all source columns stay."""
    return _load_path(_run(spark, "load_export_folder")[0], path, "exports", {"_row_seq": "long"})


def load_landing_folder(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Replace one bronze table per folder with its exports, CSV and workbooks alike, and return all records.

    `dataset` is the folder's name.
    """
    wh, _ = _run(spark, "load_landing_folder")
    out = None
    for path in paths:
        name = path.rstrip("/").rpartition("/")[2]
        part = _load_path(wh, path, name).select(F.lit(name).alias("dataset"), *landing.RECORD_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def invoice_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice numbers that each export table and each landing folder lacks within its sequence."""
    wh, _ = _run(spark, "invoice_gaps")
    bronze = _bronze(spark, folder)
    exports = {ECOMMERCE: bronze[ECOMMERCE].select("InvoiceNo"), RETAIL: bronze[RETAIL].select("Invoice")}
    exports |= {f: landing.load_folder(_files(spark, folder), f).select("invoice_no") for f in EXPORT_FOLDERS.values()}
    numbers = None
    for name, invoices in exports.items():
        part = invoices.select(F.lit(name).alias("export_name"), sequences.invoice_number(F.col(invoices.columns[0])).alias("number"))
        numbers = part if numbers is None else numbers.unionByName(part)
    wh.write(numbers.distinct(), "audit", "invoice_numbers")
    return sequences.missing_runs(wh.read("audit", "invoice_numbers"), "export_name", "number")


# ---------------------------------------------------------------- pipeline and database load

def medallion_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """One batch from the landing files and reject history; returns the run's row counts."""
    ensure_utc(spark)
    root = new_run_folder(spark, "medallion_refresh")
    return pipeline.medallion_refresh(spark, _files(spark, folder), read_table(spark, folder, REJECT_HISTORY),
                                      root, BATCH_ID, RUN_TIME)


def run_business_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The seven reports in pipeline order, each run to completion before the next.

    Silver is stored once and all reports read it. Each report is stored before the next one starts,
    so the first failure stops the run. Returns every row of every report, as JSON, in its order.
    """
    root = new_run_folder(spark, "run_business_queries")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    g = gold_plan.gold_from_silver(store(gold_plan.silver_from_tables(spark, folder), "silver"))
    out = None
    for position, (name, report) in enumerate(reports.run_business_queries(g.fact, g.products, g.customers).items(), 1):
        rows = store(report.withColumn("_order", F.monotonically_increasing_id()), name).select(
            F.lit(position).alias("position"), F.lit(name).alias("report"), F.col("_order").alias("row_order"),
            F.to_json(F.struct(*report.columns)).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out


def _report_rows(df: DataFrame, section: str, ids: list[str]) -> DataFrame:
    values = [c for c in df.columns if c not in ids]
    cast = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in values])
    out = cast.unpivot(ids, values, "metric", "value")
    if "_id" in ids:
        out = out.withColumn("metric", F.concat_ws(":", "_id", "metric"))
    if "column_name" not in ids:
        out = out.withColumn("column_name", F.lit(None).cast("string"))
    return out.select("table_name", F.lit(section).alias("section"), "column_name", "metric", "value")


def manual_eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality report per bronze table: shape, null shares, statistics, types, correlations."""
    parts = [
        _report_rows(profile_shape(spark, folder), "shape", ["table_name"]),
        _report_rows(_each_table(spark, folder, profiling.profile_nulls), "nulls", ["table_name", "column_name"]),
        _report_rows(profile_describe(spark, folder), "describe", ["table_name", "column_name"]),
        _report_rows(profile_dtypes(spark, folder).withColumnRenamed("dtype", "column_name"), "dtypes",
                     ["table_name", "column_name"]),
        _report_rows(profile_correlation(spark, folder).withColumn("column_name", F.concat_ws(" ~ ", "col_a", "col_b"))
                     .drop("col_a", "col_b"), "correlation", ["table_name", "column_name"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Full column profile per bronze table: overview, detail, frequencies, histograms,
    text lengths and alerts, as (table, section, column, metric, value) rows.

    Each table's values are counted once and stored; all sections read these counts.
    """
    keys = ["table_name", "column_name"]
    root = new_run_folder(spark, "full_profile_report")
    counts = {}
    for name, df in _bronze(spark, folder).items():
        profiling.value_counts(df, name).write.parquet(f"{root}/{name}")
        counts[name] = spark.read.parquet(f"{root}/{name}")

    def from_counts(section) -> DataFrame:
        return _each_table(spark, folder, lambda df, table: section(df, table, counted=counts[table]))

    freq = from_counts(profiling.profile_value_frequencies).select(
        *keys, F.concat_ws(":", "kind", F.col("rank").cast("string")).alias("_id"), "value", "n")
    hist = from_counts(profiling.profile_histogram).select(*keys, F.col("bin").cast("string").alias("_id"),
                                                           "lower", "upper", "n")
    alerts = from_counts(profiling.profile_alerts).select(*keys, "alert", F.lit("true").alias("flag"))
    parts = [
        _report_rows(from_counts(profiling.profile_column_overview), "overview", keys),
        _report_rows(from_counts(profiling.profile_numeric_detail), "numeric_detail", keys),
        _report_rows(freq, "value_frequencies", keys + ["_id"]),
        _report_rows(hist, "histogram", keys + ["_id"]),
        _report_rows(from_counts(profiling.profile_text_lengths), "text_lengths", keys),
        _report_rows(alerts.withColumnRenamed("alert", "_id"), "alerts", keys + ["_id"]),
    ]
    fixed = []
    for p in parts:
        fixed.append(p.select("table_name", "section", "column_name", "metric", "value"))
    out = fixed[0]
    for p in fixed[1:]:
        out = out.unionByName(p)
    return out


JDBC_URL_CONF = "spark.ledgerlake.jdbc.url"
JDBC_TABLE = "SILVER_TRANSACTIONS"


def sink_jdbc_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Load the silver transactions into a database table and read the table back.

    The URL comes from `spark.ledgerlake.jdbc.url`. With a local master it may be unset, and an
    in-memory Derby database inside this process is used; executors of a cluster could not share it.
    """
    url = spark.conf.get(JDBC_URL_CONF, None)
    if not url:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError(f"Set {JDBC_URL_CONF} to a database that every executor can reach")
        url = "jdbc:derby:memory:ledgerlake;create=true"
    wh, log = _run(spark, "sink_jdbc_bulk")
    silver, parts = _unify(spark, folder, wh, log), spark.sparkContext.defaultParallelism
    jdbc.write_table(silver, url, JDBC_TABLE, partitions=parts)
    jdbc.create_index(spark, url, JDBC_TABLE, "invoice_date")
    back = jdbc.read_table(spark, url, JDBC_TABLE, predicates=jdbc.time_ranges(silver, "invoice_date", parts))
    return back.select(*SILVER_COLUMNS)


# ---------------------------------------------------------------- streaming jobs

def _stream_run(spark: SparkSession, label: str) -> tuple[str, str]:
    ensure_utc(spark)
    root = new_run_folder(spark, label)
    return root + "/tables", root + "/checkpoint"


def incremental_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files streamed in as they arrive; returns every record loaded."""
    root, ckpt = _stream_run(spark, "incremental_bronze_ingest")
    files = stream_sources.table_stream(spark, folder, f"{LANDING}.parquet")
    stream_sources.run_to_end(bronze_ingest.start(files, root, ckpt))
    return bronze_ingest.loaded_records(spark, root)


def _line_streams(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: stream_sources.table_stream(spark, folder, f"{name}.parquet")
            for name in gold_plan.SOURCE_ORDER}


def streaming_silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Both exports streamed through the silver merge; returns silver after all input."""
    root, ckpt = _stream_run(spark, "streaming_silver_merge")
    stream_sources.run_to_end(silver_merge.start(_line_streams(spark, folder), root, ckpt, RUN_TIME))
    return silver_merge.current_silver(spark, root)


def streaming_monthly_net_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Both exports streamed into live monthly totals; returns the totals after all input."""
    root, ckpt = _stream_run(spark, "streaming_monthly_net_sales")
    stream_sources.run_to_end(monthly_sales.start(_line_streams(spark, folder), root, ckpt))
    return monthly_sales.current_totals(spark, root)
