"""Data-quality jobs against their SQL statements, and the blocked running maximum."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import quality, quality_sql
from ledgerlake.plans import jobs
from tests.oracle import assert_same

NAMES = [
    "late_arrivals", "invoice_attribute_conflicts", "country_variants", "stock_code_collisions",
    "source_overlap", "duplicate_price_conflicts", "reject_reason_summary", "reject_log_repeats",
    "audit_row_counts", "profile_duplicates", "reject_log_compaction",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quality_job_matches_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    sql = getattr(quality_sql, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)


def test_running_max_in_blocks_matches_brute_force(spark):
    # Made-up sequence with gaps, repeated order values (copies) and a null value.
    base = dt.datetime(2011, 1, 1)
    rows = [(seq, None if seq == 17 else base + dt.timedelta(hours=(seq * 7919) % 50))
            for seq in list(range(0, 40)) + [5, 5, 100, 250, 251]]
    df = spark.createDataFrame(rows, "seq long, t timestamp")
    got = sorted((r.seq, r.t, r.m) for r in
                 quality.running_max_before(df, "seq", "t", "m", rows_per_block=4).collect())
    expected = []
    for seq, t in rows:
        earlier = [u for s, u in rows if s < seq and u is not None]
        expected.append((seq, t, max(earlier) if earlier else None))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_a_far_off_number_leaves_blocks_even(spark):
    df = spark.range(1000).union(spark.createDataFrame([(10 ** 15,)], "id long"))
    sizes = [r["count"] for r in quality.with_blocks(df, "id", 100).groupBy("_block").count().collect()]
    assert sum(sizes) == 1001 and max(sizes) <= 200
    got = quality.running_max_before(df, "id", "id", "m", rows_per_block=100)
    assert sorted(r.m for r in got.where("m is not null").collect()) == list(range(1000))


def test_late_arrivals_blocks_agree_with_one_block(spark, odd):
    raw = spark.read.parquet(f"{odd}/online_retail.parquet")
    one = quality.late_arrivals(raw, "online_retail")
    many = quality.late_arrivals(raw, "online_retail", rows_per_block=500)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert one.count() > 0
