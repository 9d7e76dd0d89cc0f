"""Sinks (tables, reject log, JDBC) and the whole batch pipeline: round trips and re-runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.conform import REJECT_COLUMNS
from ledgerlake.plans import jobs, pipeline
from ledgerlake.sinks.tables import RejectLog, Warehouse

RUN = dt.datetime(2011, 12, 10, 6, tzinfo=dt.timezone.utc)


def _rejects(spark, n, source="ecommerce_data"):
    rows = [(f"I{i}", "A", None, 1, dt.datetime(2011, 1, 1), 0.0, -1, "UK", True, False, source,
             "Precio unitario menor o igual a cero", dt.datetime(2011, 12, 10, 6)) for i in range(n)]
    schema = ("invoice_no string, stock_code string, description string, quantity bigint, "
              "invoice_date timestamp, unit_price double, customer_id bigint, country string, "
              "is_guest_customer boolean, is_return boolean, source_dataset string, "
              "rejection_reason string, rejection_date timestamp")
    return spark.createDataFrame(rows, schema)


def test_skip_empty_keeps_or_replaces(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.range(3), "silver", "t")
    assert not wh.write(spark.range(0), "silver", "t", skip_empty=True)
    assert wh.read("silver", "t").count() == 3
    assert wh.write(spark.range(0), "silver", "t")
    assert wh.read("silver", "t").count() == 0


def test_a_stopped_write_leaves_the_old_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.range(3), "silver", "t")
    with pytest.raises(Exception, match="stopped"):
        wh.write(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id")), "silver", "t")
    assert Warehouse(spark, scratch).read("silver", "t").count() == 3
    # A stop while the list of tables is written leaves half a file, made up here.
    with open(f"{scratch}/_tables/2.json", "w") as half:
        half.write('{"tables": {"silv')
    other = Warehouse(spark, scratch)
    assert other.read("silver", "t").count() == 3
    old = other.read("silver", "t")
    other.write(other.read("silver", "t").where("id > 0"), "silver", "t")
    assert (old.count(), wh.read("silver", "t").count()) == (3, 2)
    for n in range(5, 9):
        other.write(spark.range(n), "silver", "u")
        assert Warehouse(spark, scratch).read("silver", "u").count() == wh.read("silver", "u").count() == n


def test_only_tables_of_this_run_are_dropped(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.write(spark.range(3), "silver", "t")
    with pytest.raises(PermissionError):
        Warehouse(spark, scratch).drop("silver", "t")
    wh.drop("silver", "t")
    assert not wh.exists("silver", "t")
    with pytest.raises(FileNotFoundError):
        wh.read("silver", "t")


def test_several_tables_become_current_together(spark, scratch):
    wh = Warehouse(spark, scratch)
    for n in (1, 2):
        wh.stage(spark.range(n), "gold", "a")
        wh.stage(spark.range(n), "gold", "b")
        assert wh.exists("gold", "a") == (n > 1) and wh.staged("gold", "b").count() == n
        wh.publish("gold", ["a", "b"], f"r{n}")
        assert (wh.read("gold", "a").count(), wh.read("gold", "b").count(), wh.release()) == (n, n, f"r{n}")


def test_reject_log_replaces_only_its_batch(spark, scratch):
    log = RejectLog(spark, f"{scratch}/log")
    log.seed(_rejects(spark, 2).withColumn("batch_id", F.lit("b0")))
    log.write_batch(_rejects(spark, 3), "b1")
    log.write_batch(_rejects(spark, 3), "b1")
    assert log.read().groupBy("batch_id").count().orderBy("batch_id").collect() == \
        [("b0", 2), ("b1", 3)]
    log.write_batch(_rejects(spark, 4, "online_retail"), "b2")
    log.write_batch(_rejects(spark, 0), "b1")
    counts = {r.batch_id: r["count"] for r in log.read().groupBy("batch_id").count().collect()}
    assert counts == {"b0": 2, "b2": 4}
    assert log.read().columns == list(REJECT_COLUMNS) + ["batch_id"]


def test_sink_reject_log_job(spark, sf001):
    out = jobs.sink_reject_log(spark, sf001)
    history = spark.read.parquet(f"{sf001}/rejected_history.parquet")
    kept = history.where(F.col("batch_id") != jobs.BATCH_ID)
    mine = out.where(F.col("batch_id") != jobs.BATCH_ID).select(*history.columns)
    assert mine.exceptAll(kept).count() == 0 and kept.exceptAll(mine).count() == 0
    assert out.where(F.col("batch_id") == jobs.BATCH_ID).count() == jobs.quarantine_rejects(spark, sf001).count()


def test_jdbc_bulk_job_returns_silver(spark, sf001):
    from ledgerlake.plans import gold
    got = jobs.sink_jdbc_bulk(spark, sf001)
    expected = gold.silver_from_tables(spark, sf001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_pipeline_counts_and_rerun(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/landing_files.parquet")
    history = spark.read.parquet(f"{sf001}/rejected_history.parquet")
    root = f"{scratch}/wh"
    first = {(r.stage, r.source_dataset): r.n_rows
             for r in pipeline.medallion_refresh(spark, files, history, root, "b20111209", RUN).collect()}
    for s in ("ecommerce_data", "online_retail"):
        assert first[("read", s)] == first[("valid", s)] + first[("rejected", s)]
    assert first[("before_dedup", "all")] == first[("valid", "ecommerce_data")] + first[("valid", "online_retail")]
    wh = Warehouse(spark, root)
    tables = [("silver", "transactions"), ("gold", "fact_sales"), ("gold", "dim_products"),
              ("gold", "dim_customers"), ("silver", "rejected_log"), ("reports", "monthly_net_sales")]
    before = {t: sorted(map(str, (wh.read(*t) if t[1] != "rejected_log" else
                                  RejectLog(spark, wh.path(*t)).read()).collect())) for t in tables}
    second = {(r.stage, r.source_dataset): r.n_rows
              for r in pipeline.medallion_refresh(spark, files, history, root, "b20111209", RUN).collect()}
    assert second == first
    after = {t: sorted(map(str, (wh.read(*t) if t[1] != "rejected_log" else
                                 RejectLog(spark, wh.path(*t)).read()).collect())) for t in tables}
    assert after == before
    assert first[("after_dedup", "all")] == len(before[("gold", "fact_sales")])
    assert spark.sql("SELECT count(*) AS n FROM fact_sales").first().n == first[("after_dedup", "all")]


def test_pipeline_repairs_a_run_stopped_part_way(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/landing_files.parquet")
    history = spark.read.parquet(f"{sf001}/rejected_history.parquet")
    clean_root, broken_root = f"{scratch}/clean", f"{scratch}/broken"
    pipeline.medallion_refresh(spark, files, history, clean_root, "b20111209", RUN)
    # A run stopped part-way: bronze written, the reject-log seed cut short (no _SUCCESS
    # marker), a stray staging table with made-up rows.
    wh = Warehouse(spark, broken_root)
    wh.write(spark.read.parquet(f"{sf001}/ecommerce_data.parquet").limit(5), "bronze", "ecommerce_data")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        history.limit(3).write.mode("overwrite").partitionBy("batch_id", "source_dataset") \
            .parquet(wh.path("silver", "rejected_log"))
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    spark.range(2).write.mode("overwrite").parquet(wh.path("silver", "stg_retail"))
    pipeline.medallion_refresh(spark, files, history, broken_root, "b20111209", RUN)
    a, b = Warehouse(spark, clean_root), Warehouse(spark, broken_root)
    for layer, name in [("bronze", "ecommerce_data"), ("silver", "transactions"), ("gold", "fact_sales"),
                        ("gold", "dim_products"), ("reports", "country_tickets")]:
        x, y = a.read(layer, name), b.read(layer, name)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, (layer, name)
    la, lb = RejectLog(spark, a.path("silver", "rejected_log")).read(), \
        RejectLog(spark, b.path("silver", "rejected_log")).read()
    assert la.exceptAll(lb).count() == 0 and lb.exceptAll(la).count() == 0


def test_a_failed_batch_is_finished_without_its_files(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/landing_files.parquet")
    history = spark.read.parquet(f"{sf001}/rejected_history.parquet")
    clean, broken = Warehouse(spark, f"{scratch}/clean"), Warehouse(spark, f"{scratch}/broken")
    expected = sorted(pipeline.medallion_refresh(spark, files, history, clean.root, "b1", RUN).collect())
    started = []

    def failing_at(*names):
        def before(step):
            started.append(step)
            if step in names:
                raise OSError(step)
        return before

    with pytest.raises(pipeline.UnfinishedBatch, match="profile_retail, transform_retail"):
        pipeline.medallion_refresh(spark, files, history, broken.root, "b1", RUN, before_step=failing_at("transform_retail", "profile_retail"))
    assert "transform_ecommerce" in started and "unify_silver" not in started
    started.clear()
    got = pipeline.medallion_refresh(spark, files.limit(0), history.limit(0), broken.root, "b1", RUN, before_step=failing_at())
    assert sorted(got.collect()) == expected
    assert started == ["profile_retail", "transform_retail", "unify_silver", "row_counts", *pipeline.GOLD_TABLES, "publish_gold", "reports"]
    steps = {r.step: (r.finished_in_run, r.n_rows) for r in pipeline.finished_steps(spark, broken.root, "b1").collect()}
    assert {s for s, (run, _) in steps.items() if run == 2} == set(started)
    for layer, name in [("silver", "transactions"), ("gold", "fact_sales"), ("gold", "dim_customers"), ("reports", "country_tickets"),
                        ("profiles", "online_retail_nulls")]:
        x, y = clean.read(layer, name), broken.read(layer, name)
        assert x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty(), (layer, name)
    x, y = (RejectLog(spark, wh.path("silver", "rejected_log")).read() for wh in (clean, broken))
    assert x.exceptAll(y).isEmpty() and y.exceptAll(x).isEmpty()
    assert steps["fact_sales"][1] == clean.read("gold", "fact_sales").count()


def test_gold_that_fails_its_checks_is_not_published(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/landing_files.parquet")
    history = spark.read.parquet(f"{sf001}/rejected_history.parquet")
    wh = Warehouse(spark, scratch)
    pipeline.medallion_refresh(spark, files, history, scratch, "b1", RUN)
    before = wh.read("gold", "dim_products").count()

    def lose_products(step):
        if step == "publish_gold":
            wh.stage(wh.read("gold", "dim_products").limit(1), "gold", "dim_products")

    with pytest.raises(pipeline.UnfinishedBatch, match="publish_gold"):
        pipeline.medallion_refresh(spark, files, history, scratch, "b2", RUN, before_step=lose_products)
    assert wh.read("gold", "dim_products").count() == before and wh.release() == "b1 1"
    pipeline.medallion_refresh(spark, files, history, scratch, "b2", RUN, restart=True)
    assert wh.read("gold", "dim_products").count() == before and wh.release() == "b2 3"


def test_a_batch_starts_anew_after_another_one(spark, scratch):
    steps = ["a", "b"]
    pipeline.StepLog(spark, scratch, "one", steps).finish("a", 1)
    assert pipeline.StepLog(spark, scratch, "one", steps).done == {"a"}
    pipeline.StepLog(spark, scratch, "two", steps).finish("a", 1)
    assert pipeline.StepLog(spark, scratch, "one", steps).done == set()
    log = pipeline.StepLog(spark, scratch, "two", steps)
    log.finish("b", 1)
    assert log.run == 2 and pipeline.StepLog(spark, scratch, "two", steps).done == set()
