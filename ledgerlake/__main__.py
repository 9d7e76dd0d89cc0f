"""Command line: run one job over a folder of tables, or the whole batch into a warehouse.

    python -m ledgerlake job monthly_net_sales --tables /data/retail [--out /path/result]
    python -m ledgerlake pipeline --landing /landing --history /warehouse/rejected_history \\
        --warehouse /warehouse --batch-id b20111209 [--run-time 2011-12-10T06:00:00+00:00]
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlake.plans import jobs, pipeline


def job_names() -> list[str]:
    """Public (spark, folder) jobs of ledgerlake.plans.jobs."""
    out = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("job", help="run one job and show or write its result")
    run.add_argument("name", choices=job_names())
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    pipe = sub.add_parser("pipeline", help="run one batch from landing files to reports")
    pipe.add_argument("--landing", required=True, help="folder that holds ecommerce_data/ and online_retail/")
    pipe.add_argument("--history", required=True, help="Parquet reject log before this batch")
    pipe.add_argument("--warehouse", required=True, help="warehouse root for all layer tables")
    pipe.add_argument("--batch-id", required=True)
    pipe.add_argument("--run-time", help="ISO time with offset; default now")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("ledgerlake").getOrCreate()
    if args.command == "job":
        df = getattr(jobs, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
        return 0
    run_time = dt.datetime.fromisoformat(args.run_time) if args.run_time else dt.datetime.now(dt.timezone.utc)
    history = spark.read.parquet(args.history)
    folders = {name: f"/{name}/" for name in pipeline.SOURCES}
    counts = pipeline.medallion_refresh(spark, args.landing, history, args.warehouse, args.batch_id, run_time, folders)
    counts.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
