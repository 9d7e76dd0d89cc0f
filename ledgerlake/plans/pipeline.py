"""The whole batch: landing files to bronze, profiles, silver, reject log, gold and reports.

The batch is a list of steps. Every step replaces its tables in full from stored tables before it, and
a log records each step that has finished. So running a finished batch again gives the same state, and
running a stopped one repeats only what is left, even if the landing files are gone by then. Staging
tables stay until the next batch replaces them. Empty results replace their tables with empty ones.
The gold tables become current together, once their checks have passed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import gate, profiling, quality, star
from ledgerlake.operators.conform import SILVER_COLUMNS, conform_source
from ledgerlake.operators.dedup import unify
from ledgerlake.plans import reports
from ledgerlake.session import ensure_utc
from ledgerlake.sinks.tables import RejectLog, Warehouse, path_exists
from ledgerlake.sources import csv_folder, landing

SOURCES = ("ecommerce_data", "online_retail")
STAGING = {"ecommerce_data": "stg_ecommerce", "online_retail": "stg_retail"}
GOLD_TABLES = ("fact_sales", "dim_products", "dim_customers")
# Keep-last order within a source for files: path, then record number.
FILE_ORDER = ("_path", "_record_no")
BRONZE_LINEAGE = ("path", "record_no")
MANUAL_PROFILES = {
    "shape": profiling.profile_shape, "nulls": profiling.profile_nulls,
    "describe": profiling.profile_describe, "dtypes": profiling.profile_dtypes,
    "correlation": profiling.profile_correlation,
}


def _bronze_as_lines(bronze: DataFrame) -> DataFrame:
    """Bronze records as raw lines for conforming: lineage becomes the technical order columns."""
    return (bronze.withColumnRenamed("path", "_path").withColumnRenamed("record_no", "_record_no")
            .drop("source_index"))


class UnfinishedBatch(RuntimeError):
    """Steps of a batch failed; running the batch again finishes it."""


class StepLog:
    """Which steps of each batch have finished, in which run, and how many rows they made.

    A run continues the batch's last attempt if steps of it are left and no other batch has started since,
    as that would have replaced the stored tables. Else it is a new attempt from the first step. Each entry
    is a file of its own, written after the step's tables, so a stop at any moment repeats at most the step
    that it hit. `restart` asks for a new attempt in any case.
    """

    SCHEMA = "batch_id string, attempt long, run long, step string, n_rows long"

    def __init__(self, spark: SparkSession, root: str, batch_id: str, steps: Sequence[str],
                 restart: bool = False):
        self.spark, self.path, self.batch_id = spark, f"{root}/audit/steps", batch_id
        entries = self.entries()
        latest = entries.agg(F.max("attempt")).first()[0] or 0
        own = entries.where((F.col("attempt") == latest) & (F.col("batch_id") == batch_id)).collect()
        if restart or not own or {r.step for r in own} >= set(steps):
            latest, own = latest + 1, []
        self.attempt, self.run = latest, 1 + max((r.run for r in own), default=0)
        self.done = {r.step for r in own}

    def entries(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def finish(self, step: str, n_rows: int) -> None:
        self.spark.createDataFrame([(self.batch_id, self.attempt, self.run, step, n_rows)], self.SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.path)
        self.done.add(step)


class Refresh:
    """The steps of one batch. Each reads stored tables only, replaces its own, and returns its row count."""

    def __init__(self, spark: SparkSession, files: DataFrame | str, history: DataFrame, root: str,
                 batch_id: str, run_time: dt.datetime, folders: dict[str, str] | None = None, restart: bool = False):
        self.spark, self.files, self.history = spark, files, history
        self.batch_id, self.run_time = batch_id, run_time
        self.folders = folders or {name: f"/landing/{name}/" for name in SOURCES}
        self.wh = Warehouse(spark, root)
        self.rejects = RejectLog(spark, self.wh.path("silver", "rejected_log"))
        ecommerce, retail = SOURCES
        # Every step with the steps whose tables it reads.
        self.steps: dict[str, tuple[Callable[[], int], tuple[str, ...]]] = {
            "ingest_bronze_ecommerce": (lambda: self._ingest(ecommerce), ()),
            "ingest_bronze_retail": (lambda: self._ingest(retail), ()),
            "profile_ecommerce": (lambda: self._profile(ecommerce), ("ingest_bronze_ecommerce",)),
            "profile_retail": (lambda: self._profile(retail), ("ingest_bronze_retail",)),
            "seed_reject_log": (self._seed, ()),
            "transform_ecommerce": (lambda: self._transform(ecommerce), ("ingest_bronze_ecommerce", "seed_reject_log")),
            "transform_retail": (lambda: self._transform(retail), ("ingest_bronze_retail", "seed_reject_log")),
            "unify_silver": (self._unify, ("transform_ecommerce", "transform_retail")),
            "row_counts": (self._count, ("unify_silver",)),
            **{name: (lambda name=name: self._gold(name), ("unify_silver",)) for name in GOLD_TABLES},
            "publish_gold": (self._publish, GOLD_TABLES),
            "reports": (self._report, ("publish_gold",)),
        }
        self.log = StepLog(spark, self.wh.root, batch_id, list(self.steps), restart)

    def run(self, before_step: Callable[[str], None] | None = None) -> None:
        """Run every unfinished step whose inputs are there; fails after the last one if any step failed."""
        failed: dict[str, Exception] = {}
        for name, (step, needs) in self.steps.items():
            if name in self.log.done or not self.log.done.issuperset(needs):
                continue
            try:
                if before_step:
                    before_step(name)
                self.log.finish(name, step())
            except Exception as error:  # independent steps still run; the error is raised below
                failed[name] = error
        if failed:
            raise UnfinishedBatch(f"Batch {self.batch_id} failed in {', '.join(failed)}") from next(iter(failed.values()))

    def _write(self, df: DataFrame, layer: str, name: str) -> int:
        self.wh.write(df, layer, name)
        return self.wh.read(layer, name).count()

    def _ingest(self, source: str) -> int:
        """Every loadable file of the source's folder, from a listing with contents or from its path."""
        if isinstance(self.files, str):
            def store(df: DataFrame, name: str) -> DataFrame:
                self.wh.write(df, "staging", f"{source}_{name}")
                return self.wh.read("staging", f"{source}_{name}")
            records = csv_folder.load_path(self.spark, self.files.rstrip("/") + self.folders[source], store).select(*landing.RECORD_COLUMNS)
        else:
            records = landing.load_folder(self.files, self.folders[source])
        return self._write(records, "bronze", source)

    def _profile(self, source: str) -> int:
        """Profiles of the stored columns without lineage."""
        table = self.wh.read("bronze", source).drop(*BRONZE_LINEAGE)
        return sum(self._write(profile(table, source), "profiles", f"{source}_{kind}") for kind, profile in MANUAL_PROFILES.items())

    def _seed(self) -> int:
        """The log starts from the history once; a completed seed leaves a marker, so a seed cut short is redone."""
        if self.rejects.is_seeded():
            return 0
        self.rejects.seed(self.history)
        return self.rejects.read().count()

    def _transform(self, source: str) -> int:
        """The source's valid lines as staging table, and its rejects in this batch's part of the log."""
        valid, rejected = conform_source(_bronze_as_lines(self.wh.read("bronze", source)), source, self.run_time)
        self.rejects.write_source(rejected, self.batch_id, source)
        return self._write(valid.select(*SILVER_COLUMNS, *FILE_ORDER), "silver", STAGING[source])

    def _unify(self) -> int:
        staged = [self.wh.read("silver", STAGING[name]) for name in SOURCES]
        return self._write(unify(staged, row_order=FILE_ORDER).select(*SILVER_COLUMNS), "silver", "transactions")

    def _count(self) -> int:
        bronze, staged = ({name: self.wh.read(layer, table[name]) for name in SOURCES}
                          for layer, table in (("bronze", dict(zip(SOURCES, SOURCES))), ("silver", STAGING)))
        batch = self.rejects.read().where(F.col("batch_id") == self.batch_id)
        return self._write(_audit(self.spark, bronze, staged, batch, self.wh.read("silver", "transactions")),
                           "audit", f"row_counts_{self.batch_id}")

    def _gold(self, name: str) -> int:
        self.wh.stage(getattr(star, name)(self.wh.read("silver", "transactions")), "gold", name)
        return self.wh.staged("gold", name).count()

    def _publish(self) -> int:
        """Check the new gold tables and make them current; if a blocking check fails, the previous ones stay."""
        release = f"{self.batch_id} {self.log.attempt}"
        if self.wh.release() != release:  # else a run stopped right after it had published them
            tables = [self.wh.staged("gold", name) for name in GOLD_TABLES]
            several = quality.inconsistent_descriptions(self.wh.read("silver", "transactions"))
            self.wh.write(gate.gold_checks(*tables, several), "audit", "gold_checks")
            failed = gate.blocking_failures(self.wh.read("audit", "gold_checks"))
            if failed:
                raise ValueError(f"The new gold tables fail {', '.join(failed)}")
            self.wh.publish("gold", GOLD_TABLES, release)
        return self.wh.read("audit", "gold_checks").count()

    def _report(self) -> int:
        """The reports over the stored gold tables."""
        made = reports.run_business_queries(*[self.wh.read("gold", name) for name in GOLD_TABLES])
        return sum(self._write(report, "reports", name) for name, report in made.items())


def medallion_refresh(spark: SparkSession, files: DataFrame | str, history: DataFrame, root: str,
                      batch_id: str, run_time: dt.datetime, folders: dict[str, str] | None = None,
                      before_step: Callable[[str], None] | None = None, restart: bool = False) -> DataFrame:
    """Run one batch into the warehouse at `root` and return its row counts (the audit table).

    `files` is a file listing with contents, or the root path below which the landing folders lie.
    `before_step` is called with the name of each step that starts, for example to log it. If a step fails,
    those that don't need it still run, and UnfinishedBatch is raised at the end. Running the batch again then
    repeats only the steps that have not finished, or all of them with `restart`, as when gold failed its checks
    and the exports were mended.
    """
    ensure_utc(spark)
    refresh = Refresh(spark, files, history, root, batch_id, run_time, folders, restart)
    refresh.run(before_step)
    register_gold_views(spark, root)
    return refresh.wh.read("audit", f"row_counts_{batch_id}")


def finished_steps(spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    """The finished steps of a batch's last attempt: step, finished_in_run (from 1) and n_rows."""
    entries = spark.read.schema(StepLog.SCHEMA).parquet(f"{root}/audit/steps").where(F.col("batch_id") == batch_id)
    last = entries.agg(F.max("attempt")).first()[0]
    return entries.where(F.col("attempt") == last).select("step", F.col("run").alias("finished_in_run"), "n_rows")


def register_gold_views(spark: SparkSession, root: str) -> None:
    """Expose the stored gold tables as session views, so `spark.sql` serves ad hoc queries."""
    wh = Warehouse(spark, root)
    for name in GOLD_TABLES:
        wh.read("gold", name).createOrReplaceTempView(name)


def _audit(spark: SparkSession, bronze: dict[str, DataFrame], staged: dict[str, DataFrame],
           batch_rejects: DataFrame, silver: DataFrame) -> DataFrame:
    parts = []
    for name in SOURCES:
        parts.append(bronze[name].agg(F.count("*").alias("n_rows"))
                     .select(F.lit("read").alias("stage"), F.lit(name).alias("source_dataset"), "n_rows"))
        parts.append(staged[name].agg(F.count("*").alias("n_rows"))
                     .select(F.lit("valid").alias("stage"), F.lit(name).alias("source_dataset"), "n_rows"))
        parts.append(batch_rejects.where(F.col("source_dataset") == name).agg(F.count("*").alias("n_rows"))
                     .select(F.lit("rejected").alias("stage"), F.lit(name).alias("source_dataset"), "n_rows"))
    before = None
    for name in SOURCES:
        c = staged[name].select(F.lit(1).alias("_one"))
        before = c if before is None else before.unionAll(c)
    parts.append(before.agg(F.count("*").alias("n_rows"))
                 .select(F.lit("before_dedup").alias("stage"), F.lit("all").alias("source_dataset"), "n_rows"))
    parts.append(silver.agg(F.count("*").alias("n_rows"))
                 .select(F.lit("after_dedup").alias("stage"), F.lit("all").alias("source_dataset"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
