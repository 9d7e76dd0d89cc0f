"""Small inputs with results worked out by hand: odd headers, tiny and infinite prices, returns first."""

import datetime as dt
import json
from pathlib import Path

import pytest

from ledgerlake.functions.money import exact_sum
from ledgerlake.functions.timeparse import parse_utc_timestamp
from ledgerlake.operators import profiling
from ledgerlake.operators.profiling import profile_histogram
from ledgerlake.plans import gold, jobs, reports
from ledgerlake.session import WAREHOUSE_CONF
from ledgerlake.sinks.tables import RejectLog
from ledgerlake.streaming import bronze_ingest
from pyspark.sql import functions as F


def test_sums_keep_tiny_and_infinite_values(spark):
    tiny = spark.range(1000).select(F.lit(0.00004).alias("v"))
    assert tiny.agg(exact_sum(F.col("v"))).first()[0] == pytest.approx(0.04, rel=1e-12)
    assert tiny.limit(1).select(F.lit(float("inf")).alias("v")).agg(exact_sum(F.col("v"))).first()[0] == float("inf")


def test_a_bare_time_is_no_invoice_time(spark):
    texts = spark.createDataFrame([("8:26",), ("2010-12-01 08:26:00",), ("2010-12-01T08:26:00+01:00",)], "t string")
    parsed = [r[0] for r in texts.select(parse_utc_timestamp(F.col("t"), strict=False).cast("string")).collect()]
    assert parsed == [None, "2010-12-01 08:26:00", "2010-12-01 07:26:00"]


def test_every_value_lies_in_its_histogram_bin(spark, sf01):
    table = spark.read.parquet(f"{sf01}/online_retail.parquet").select("index")
    values = [r[0] for r in table.collect()]
    bins = profile_histogram(table, "t").collect()
    for b in bins:
        last = b.bin == max(x.bin for x in bins)
        assert b.n == sum(b.lower <= v < b.upper or (last and v >= b.upper) for v in values)


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_approximate_invoice_counts_stay_within_two_percent(spark, folder, request):
    tables = request.getfixturevalue(folder)
    exact = {r.country: r.total_transacciones for r in jobs.country_tickets_all(spark, tables).collect()}
    for r in jobs.approx_country_tickets(spark, tables).collect():
        assert abs(r.total_transacciones - exact[r.country]) <= 0.02 * exact[r.country]


def test_a_cohort_starts_with_a_purchase(spark):
    day = dt.date
    fact = spark.createDataFrame([
        (1, day(2011, 1, 5), -5.0, True), (1, day(2011, 2, 1), 20.0, False), (1, day(2011, 3, 1), -4.0, True),
        (2, day(2011, 2, 9), 7.0, False), (3, day(2011, 2, 9), -7.0, True), (-1, day(2011, 1, 1), 9.0, False)],
        "customer_id long, date_id date, gross_revenue double, is_return boolean")
    assert sorted(map(tuple, reports.customer_cohorts(fact).collect())) == [(2011, 2, 2011, 2, 2, 27.0), (2011, 2, 2011, 3, 1, -4.0)]


def test_overlap_of_the_exports_shows_per_month(spark):
    def lines(*numbers):
        return spark.createDataFrame([(str(n), "A", 1, dt.datetime(2011, n, 1), 1) for n in numbers],
                                     "invoice_no string, stock_code string, customer_id long, invoice_date timestamp, quantity long")
    rows = reports.monthly_source_coverage(lines(1, 1, 2), lines(2, 3)).collect()
    assert sorted(map(tuple, rows)) == [(2011, 1, 1, 0, 0), (2011, 2, 0, 0, 1), (2011, 3, 0, 1, 0)]


def test_batch_ids_stay_text(spark, sf001, scratch):
    history = spark.read.parquet(f"{sf001}/rejected_history.parquet").limit(3)
    log = RejectLog(spark, f"{scratch}/log")
    log.write_batch(history, "0020111209")
    log.write_batch(history, "2011:12/10")
    log.write_batch(history, "2011:12/10")
    assert {(r.batch_id, r["count"]) for r in log.read().groupBy("batch_id").count().collect()} == {("0020111209", 3), ("2011:12/10", 3)}


def test_the_report_run_returns_every_row(spark, sf01):
    rows = jobs.run_business_queries(spark, sf01).orderBy("position", "row_order").collect()
    for name in ("monthly_net_sales", "country_tickets", "undescribed_products"):
        alone = getattr(jobs, name)(spark, sf01).toJSON().collect()
        assert [json.loads(r.row) for r in rows if r.report == name] == [json.loads(x) for x in alone]


def test_return_value_counts_months_without_returns(spark):
    fact = spark.createDataFrame([("France", dt.date(2011, 1, 1), 5.0, False), ("France", dt.date(2011, 2, 1), -2.5, True)],
                                 "country string, date_id date, gross_revenue double, is_return boolean")
    assert sorted(map(tuple, reports.country_monthly_return_value(fact).collect())) == [("France", 2011, 1, 0.0), ("France", 2011, 2, -2.5)]


def test_a_named_warehouse_is_replaced_and_resumed(spark, sf001, scratch):
    spark.conf.set(WAREHOUSE_CONF, scratch)
    try:
        loaded = [jobs.incremental_bronze_ingest(spark, sf001).count() for _ in range(2)]
        facts = [jobs.fact_sales(spark, sf001).count() for _ in range(2)]
    finally:
        spark.conf.unset(WAREHOUSE_CONF)
    assert loaded[0] == loaded[1] > 0 and facts[0] == facts[1] > 0
    assert sorted(p.name for p in Path(scratch).iterdir()) == ["fact_sales", "incremental_bronze_ingest"]


def test_a_path_repeated_within_a_batch_loads_once(spark, scratch):
    content = bytearray(b"InvoiceNo,Quantity\n536365,2\n")
    rows = [("/landing/ecommerce_data/a.csv", content)] * 2 + [("/landing/ecommerce_data/b.csv", content)]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(f"{scratch}/files")
    files = spark.readStream.schema("path string, content binary").parquet(f"{scratch}/files")
    bronze_ingest.start(files, f"{scratch}/tables", f"{scratch}/progress").awaitTermination()
    assert bronze_ingest.loaded_records(spark, f"{scratch}/tables").count() == 2


def test_an_infinite_line_counts_in_every_revenue_report(spark):
    """Made-up lines: one price is infinite, which is a valid price."""
    rows = [(str(i), "A", "MUG", 2, dt.datetime(2011, 1, 1 + i), price, 7, "France", False, False, "online_retail")
            for i, price in enumerate([1.5, float("inf"), 2.0])]
    silver = spark.createDataFrame(rows, "invoice_no string, stock_code string, description string, quantity long, invoice_date timestamp, "
                                   "unit_price double, customer_id long, country string, is_guest_customer boolean, is_return boolean, "
                                   "source_dataset string")
    fact, products, customers = (g := gold.gold_from_silver(silver)).fact, g.products, g.customers
    lines = reports.product_lines_from_silver(silver)
    totals = [reports.monthly_net_sales(fact).first().ventas_netas, reports.category_revenue_returns(fact, products).first().total_revenue_bruto,
              reports.top_products_by_revenue(fact, products).first().revenue_neto, reports.customer_type_behavior(fact, customers).first().total_revenue,
              reports.top_products_by_revenue(None, None, lines=lines).first().revenue_neto, reports.customer_cohorts(fact).first().net_revenue,
              reports.monthly_category_net_sales_from_silver(silver).first().ventas_netas,
              reports.customer_type_monthly(fact, customers).first().total_revenue]
    assert totals == [float("inf")] * len(totals)


def test_doubles_read_as_plain_digits(spark):
    values = {0.0001: "0.0001", -0.0: "0.0", 0.00012345678901234567: "0.00012345678901234567", -2.5e-8: "-0.000000025", 12345678.25: "12345678.25"}
    table = spark.createDataFrame([(v,) for v in [*values, 0.0]], "v double")
    assert {r[0] for r in table.select(profiling.double_text(F.col("v"))).collect()} == set(values.values())
    overview = profiling.profile_column_overview(table, "t").first()
    assert (overview.n_distinct, overview.n_unique) == (5, 4)
