"""The command line runs a job over a folder of tables and writes its result."""

from ledgerlake.__main__ import job_names, main


def test_job_names_cover_the_jobs():
    names = job_names()
    assert {"monthly_net_sales", "medallion_refresh", "streaming_silver_merge", "scan_csv"} <= set(names)
    assert not any(n.startswith("_") for n in names)


def test_job_writes_parquet(spark, sf001, scratch):
    out = f"{scratch}/tickets"
    assert main(["job", "country_tickets", "--tables", sf001, "--out", out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["country", "total_transacciones", "ticket_promedio"] and got.count() > 0
