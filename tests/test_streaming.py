"""Streaming jobs: arrival in pieces and in any order, a stop part-way, and a restart."""

import datetime as dt
import random
import time
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.plans import gold, jobs, reports
from ledgerlake.streaming import bronze_ingest, monthly_sales, silver_merge
from ledgerlake.streaming.sources import run_to_end, table_stream


def _split(spark, df, folder, name, pieces, seed):
    """Write a table as several files of consecutive rows, named in a shuffled order."""
    order = list(range(pieces))
    random.Random(seed).shuffle(order)
    bounded = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("_row_seq")) - 1)
    for i, piece in enumerate(order):
        bounded.where(F.col("_piece") == piece).drop("_piece") \
            .coalesce(1).write.parquet(f"{folder}/{name}_{i:03d}")
    return f"{name}_*"


def _streams(spark, tables, scratch, pieces=4):
    out = {}
    for k, name in enumerate(gold.SOURCE_ORDER):
        df = spark.read.parquet(f"{tables}/{name}.parquet")
        folder = f"{scratch}/in_{name}"
        _split(spark, df, folder, name, pieces, seed=k)
        out[name] = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1") \
            .option("recursiveFileLookup", "true").parquet(folder)
    return out


def _reopen(spark, tables, scratch):
    """The same piece folders as _streams wrote, read as fresh streams after a stop."""
    return {n: spark.readStream.schema(spark.read.parquet(f"{tables}/{n}.parquet").schema)
            .option("maxFilesPerTrigger", "1").option("recursiveFileLookup", "true")
            .parquet(f"{scratch}/in_{n}") for n in gold.SOURCE_ORDER}


def _stop_after_batches(query, n, limit=120):
    start = time.time()
    while len(query.recentProgress) < n and time.time() - start < limit and query.isActive:
        time.sleep(0.5)
    query.stop()


def test_silver_merge_survives_restart(spark, odd, scratch):
    root, ckpt = f"{scratch}/t", f"{scratch}/c"
    first = silver_merge.start(_streams(spark, odd, scratch), root, ckpt, processing_time="1 second")
    _stop_after_batches(first, 2)
    run_to_end(silver_merge.start(_reopen(spark, odd, scratch), root, ckpt))
    got = silver_merge.current_silver(spark, root)
    expected = gold.silver_from_tables(spark, odd)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    rejected = gold.conform_all(gold.read_bronze(spark, odd)).rejected
    expected_rejects = sum(rejected[n].count() for n in gold.SOURCE_ORDER)
    assert silver_merge.reject_log(spark, root).count() == expected_rejects


def test_monthly_sales_match_batch_after_restart(spark, odd, scratch):
    root, ckpt = f"{scratch}/t", f"{scratch}/c"
    streams = _streams(spark, odd, scratch)
    first = monthly_sales.start(streams, root, ckpt, processing_time="1 second")
    _stop_after_batches(first, 2)
    run_to_end(monthly_sales.start(_reopen(spark, odd, scratch), root, ckpt))
    got = [tuple(r) for r in monthly_sales.current_totals(spark, root).collect()]
    expected = [tuple(r) for r in reports.monthly_net_sales(gold.gold_from_tables(spark, odd).fact).collect()]
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert all(abs(g[2] - e[2]) < 1e-6 for g, e in zip(got, expected))
    # A read needs no more than one row per day, whatever number of lines came in.
    totals = monthly_sales.day_totals(spark, root).read()
    assert totals.count() == totals.select("date_id").distinct().count()


def test_incremental_ingest_loads_each_file_once(spark, sf001, scratch):
    files = spark.read.parquet(f"{sf001}/landing_files.parquet")
    folder = f"{scratch}/files"
    paths = sorted(r.path for r in files.select("path").collect())
    random.Random(3).shuffle(paths)
    for i, p in enumerate(paths):
        files.where(F.col("path") == p).coalesce(1).write.parquet(f"{folder}/f{i:03d}")
    # The first file arrives a second time, in a later drop.
    files.where(F.col("path") == paths[0]).coalesce(1).write.parquet(f"{folder}/f999")

    def stream():
        return spark.readStream.schema(files.schema).option("maxFilesPerTrigger", "3") \
            .option("recursiveFileLookup", "true").parquet(folder)

    root, ckpt = f"{scratch}/t", f"{scratch}/c"
    first = bronze_ingest.start(stream(), root, ckpt, processing_time="1 second")
    _stop_after_batches(first, 2)
    run_to_end(bronze_ingest.start(stream(), root, ckpt))
    got = bronze_ingest.loaded_records(spark, root)
    batch = jobs.ingest_bronze_ecommerce(spark, sf001).withColumn("dataset", F.lit("ecommerce_data")) \
        .unionByName(jobs.ingest_bronze_retail(spark, sf001).withColumn("dataset", F.lit("online_retail")))
    batch = batch.select(*got.columns)
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def _as_folders(spark, scratch, split_by=(), **tables):
    """Tables stored as folders of several files, as Spark writes them, or of partition folders."""
    for name, df in tables.items():
        df.repartition(2).write.partitionBy(*split_by).parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_ingest_streams_a_listing_stored_as_a_folder(spark, scratch):
    header, at = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country", dt.datetime(2011, 1, 1)
    files = [(f"/landing/{folder}/{i}.csv", at, 1, f"{header}\n{folder}{i},A,MUG,1,2011-01-01 10:00:00,2.5,1,France\n".encode())
             for folder in ("ecommerce_data", "online_retail") for i in range(3)]
    folder = _as_folders(spark, scratch, landing_files=spark.createDataFrame(
        files, "path string, modification_time timestamp, length long, content binary"))
    loaded = jobs.incremental_bronze_ingest(spark, folder)
    assert sorted(r.invoice_no for r in loaded.collect()) == sorted(f"{f}{i}" for f in ("ecommerce_data", "online_retail") for i in range(3))


def _exports(spark, scratch, split_by=()):
    """Both exports with one line that they share and one each of their own, stored as folders."""
    line = "A string, StockCode string, Description string, Quantity long, InvoiceDate string, B double, C double, Country string, _row_seq long"
    lines = {name: [(n, "A", "MUG", 2, f"2011-0{m}-01 10:00:00", price, 1.0, "France", i) for i, (n, m, price) in enumerate(own)]
             for name, own in (("ecommerce_data", [("1", 1, 9.0), ("2", 1, 1.5)]), ("online_retail", [("1", 1, 2.0), ("3", 2, 4.0)]))}
    heads = {"ecommerce_data": ("InvoiceNo", "UnitPrice", "CustomerID"), "online_retail": ("Invoice", "Price", "Customer_ID")}
    return _as_folders(spark, scratch, split_by, **{name: spark.createDataFrame(rows, line).withColumnsRenamed(dict(zip("ABC", heads[name])))
                                          for name, rows in lines.items()})


def test_monthly_sales_stream_tables_stored_as_folders(spark, scratch):
    totals = jobs.streaming_monthly_net_sales(spark, _exports(spark, scratch))
    assert [tuple(r) for r in totals.collect()] == [(2011, 1, 7.0), (2011, 2, 8.0)]


def test_monthly_sales_stream_tables_split_into_partition_folders(spark, scratch):
    totals = jobs.streaming_monthly_net_sales(spark, _exports(spark, scratch, ["Country"]))
    assert [tuple(r) for r in totals.collect()] == [(2011, 1, 7.0), (2011, 2, 8.0)]


def test_silver_merge_streams_tables_stored_as_folders(spark, scratch):
    silver = jobs.streaming_silver_merge(spark, _exports(spark, scratch))
    assert sorted((r.invoice_no, r.unit_price) for r in silver.collect()) == [("1", 2.0), ("2", 1.5), ("3", 4.0)]


def test_silver_merge_streams_tables_split_into_partition_folders(spark, scratch):
    silver = jobs.streaming_silver_merge(spark, _exports(spark, scratch, ["Country"]))
    assert sorted((r.invoice_no, r.unit_price, r.country) for r in silver.collect()) == [("1", 2.0, "France"), ("2", 1.5, "France"), ("3", 4.0, "France")]


def test_a_table_streams_as_a_file_or_a_folder(spark, scratch):
    spark.range(5).coalesce(1).write.parquet(f"{scratch}/folder.parquet")
    part = next(p for p in Path(scratch, "folder.parquet").iterdir() if p.suffix == ".parquet")
    Path(scratch, "file.parquet").write_bytes(part.read_bytes())
    for name in ("file", "folder"):
        query = table_stream(spark, scratch, f"{name}.parquet").writeStream.format("parquet").trigger(availableNow=True)
        run_to_end(query.option("checkpointLocation", f"{scratch}/c_{name}").start(f"{scratch}/out_{name}"))
        assert spark.read.parquet(f"{scratch}/out_{name}").count() == 5
