"""Daily loads: any order of days, repeated days and a stop part-way lead to the batch's tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import daily_load, gold, jobs, report_sql
from ledgerlake.operators.dedup import keep_last
from ledgerlake.sinks.daily import DailyTable, last_lines
from ledgerlake.sinks.tables import Warehouse
from ledgerlake.sources.tables import ECOMMERCE, RETAIL
from tests.oracle import assert_same

RETAIL_SCHEMA = ("Invoice string, StockCode string, Description string, Quantity long, InvoiceDate string, Price double, "
                 "Customer_ID double, Country string, _row_seq long")
EXPORT_SCHEMA = RETAIL_SCHEMA.replace("Invoice string", "InvoiceNo string").replace("Price", "UnitPrice").replace("Customer_ID", "CustomerID")


def lines(spark, schema, rows):
    """An export from (invoice, day of January, quantity, price) rows made up for the test."""
    return spark.createDataFrame([(i, "A", "MUG", q, f"2011-01-0{d} 10:00:00", p, 7.0, "France", n)
                                  for n, (i, d, q, p) in enumerate(rows)], schema)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_days_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same(jobs.daily_sales_load(spark, folder), folder, report_sql.DAILY_SALES_LOAD_SQL) > 0


def test_days_load_in_any_order_and_once(spark, scratch, monkeypatch):
    history = lines(spark, RETAIL_SCHEMA, [("1", 1, 2, 5.0), ("2", 3, 1, 4.0), ("3", 3, 1, 0.0)])
    export = lines(spark, EXPORT_SCHEMA, [("1", 1, 2, 9.0), ("4", 1, 3, 1.0), ("4", 1, 3, 2.0), ("5", 1, 1, -1.0), ("6", 2, 1, 0.0), ("7", 3, -1, 8.0)])

    def load_day(day):
        daily_load.load_export(spark, scratch, export.where(F.col("InvoiceDate").startswith(f"2011-01-0{day}")), ECOMMERCE)

    def loaded():
        log = daily_load.load_log(spark, scratch).where(F.col("source_dataset") == ECOMMERCE).orderBy("date_id")
        return [tuple(r.asDict()[c] for c in ("date_id", "n_read", "n_rejected", "n_new", "n_known", "net_revenue_new")) for r in log.collect()]

    daily_load.load_export(spark, scratch, history, RETAIL)
    load_day(3)
    # The load of the first day stops after silver, before the fact is written, and runs again.
    with monkeypatch.context() as patch:
        patch.setattr(daily_load, "fact_table", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_day(1)
    for day in (1, 2, 1, 3):
        load_day(day)
    daily_load.load_export(spark, scratch, history, RETAIL)
    assert loaded() == [(dt.date(2011, 1, 1), 4, 1, 1, 2, 6.0), (dt.date(2011, 1, 2), 1, 1, 0, 0, 0.0),
                        (dt.date(2011, 1, 3), 1, 0, 1, 0, -8.0)]
    silver = daily_load.silver_table(spark, scratch).read()
    assert sorted((r.invoice_no, r.unit_price) for r in silver.collect()) == [("1", 5.0), ("2", 4.0), ("4", 2.0), ("7", 8.0)]
    fact = daily_load.fact_table(spark, scratch).read()
    expected = gold.gold_from_silver(silver).fact
    assert fact.count() == 4 and fact.exceptAll(expected).isEmpty()
    assert daily_load.reject_table(spark, scratch).read().count() == 3


def test_an_unlisted_version_is_not_read(spark, scratch):
    table = DailyTable(spark, scratch, "n long, date_id date")
    day = dt.date(2011, 1, 1)
    rows = [spark.createDataFrame([(n, day)], table.schema) for n in (1, 2)]
    assert table.read().collect() == []
    table.write(rows[0], [day], 1)
    rows[1].write.parquet(f"{scratch}/rows/version=2")
    assert [r.n for r in table.read().collect()] == [1]
    table.write(rows[1], [day], 2)
    assert [r.n for r in table.read([day]).collect()] == [2]
    assert [r.n for r in table.read([day], before=2).collect()] == [1]


def test_versions_that_lost_half_of_their_days_are_taken_over(spark, scratch):
    table = DailyTable(spark, scratch, "n long, date_id date")
    days = [dt.date(2011, 1, d) for d in range(1, 6)] + [None]
    state = {}
    for version, chosen in enumerate([days, days[:2], days[1:3], days[3:4], days[4:], days[:1]]):
        chosen_rows = [(10 * version + i, d) for i, d in enumerate(chosen) if version != 2 or i]
        table.write(spark.createDataFrame(chosen_rows, table.schema), chosen, version)
        state |= {d: None for d in chosen} | {d: n for n, d in chosen_rows}
        assert {r.date_id: r.n for r in table.read().collect()} == {d: n for d, n in state.items() if n is not None}
        assert {r.n for r in table.read(days[2:]).collect()} == {n for d, n in state.items() if d in days[2:] and n is not None}
    listed = table._versions(None)
    assert all(2 * sum(last for w, _, last in listed if w == v) >= sum(w == v for w, _, _ in listed)
               for v in {w for w, _, last in listed if last})


def test_an_issue_replaces_its_days_whole(spark, scratch):
    history = lines(spark, RETAIL_SCHEMA, [("1", 1, 2, 5.0), ("2", 3, 1, 4.0)])
    first = lines(spark, EXPORT_SCHEMA, [("1", 1, 2, 9.0), ("4", 1, 3, 1.0), ("5", 1, 1, -1.0), ("6", 2, 1, 3.0), ("7", 3, 1, 8.0)])
    second = lines(spark, EXPORT_SCHEMA, [("4", 1, 3, 2.0), ("8", 1, 1, 6.0), ("7", 3, 1, 0.0)])
    second = second.withColumn("StockCode", F.when(F.col("InvoiceNo") == "8", "B").otherwise(F.col("StockCode")))
    daily_load.load_export(spark, scratch, history, RETAIL)
    daily_load.load_export(spark, scratch, first, ECOMMERCE)
    days = [dt.date(2011, 1, d) for d in (1, 2, 3)]
    for issue, export in ((2, second), (2, second), (1, first)):  # the last two change nothing
        daily_load.load_export(spark, scratch, export, ECOMMERCE, issue=issue, days=days)
        silver = daily_load.silver_table(spark, scratch).read()
        assert sorted((r.invoice_no, r.unit_price) for r in silver.collect()) == [("1", 5.0), ("2", 4.0), ("4", 2.0), ("8", 6.0)]
    got = sorted(tuple(r)[:5] for r in daily_load.issue_changes(spark, scratch).collect())
    assert got == [(days[0], 1, 0, 1, 22.0), (days[1], 0, 1, 0, 0.0), (days[2], 0, 1, 0, 4.0)]
    full, wh = gold.gold_from_silver(silver), Warehouse(spark, scratch)
    for name, expected in (("dim_products", full.products), ("dim_customers", full.customers)):
        assert sorted(wh.read("gold", name).collect()) == sorted(expected.collect())
    assert sorted(daily_load.fact_table(spark, scratch).read().collect()) == sorted(full.fact.collect())
    assert [r.invoice_no for r in daily_load.reject_table(spark, scratch).read().collect()] == ["7"]
    with pytest.raises(ValueError):
        daily_load.load_export(spark, scratch, history, RETAIL, issue=2)


def test_a_load_leaves_the_lines_of_other_sources_where_they_are(spark, scratch, monkeypatch):
    history = lines(spark, RETAIL_SCHEMA, [("1", 1, 2, 5.0), ("2", 1, 1, 4.0)])
    late = lines(spark, RETAIL_SCHEMA, [("3", 2, 1, 4.0)])
    first = lines(spark, EXPORT_SCHEMA, [("1", 1, 2, 9.0), ("4", 1, 3, 1.0), ("3", 2, 1, 9.0), ("5", 2, 1, 7.0)])
    second = first.where("InvoiceNo <> '4'")
    daily_load.load_export(spark, scratch, history, RETAIL)
    daily_load.load_export(spark, scratch, first, ECOMMERCE)
    for table in (daily_load.silver_table, daily_load.fact_table):
        assert {v for v, _, _ in table(spark, scratch).of[RETAIL]._versions(None)} == {1}

    # The second issue stops before it is logged. Then history arrives for a day that the export has already.
    with monkeypatch.context() as patch:
        patch.setattr(daily_load, "_changed_lines", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily_load.load_export(spark, scratch, second, ECOMMERCE, issue=2)
    daily_load.load_export(spark, scratch, late, RETAIL)
    silver = daily_load.silver_table(spark, scratch)
    assert sorted((r.invoice_no, r.unit_price) for r in silver.read().collect()) == [("1", 5.0), ("2", 4.0), ("3", 4.0), ("4", 1.0), ("5", 7.0)]
    daily_load.load_export(spark, scratch, second, ECOMMERCE, issue=2)
    got = sorted(tuple(r)[:5] for r in daily_load.issue_changes(spark, scratch).collect())
    assert got == [(dt.date(2011, 1, 1), 0, 1, 0, 14.0), (dt.date(2011, 1, 2), 0, 0, 0, 11.0)]
    expected = gold.gold_from_silver(silver.read()).fact
    assert sorted(daily_load.fact_table(spark, scratch).read().collect()) == sorted(expected.collect())


def test_lines_are_shuffled_once_for_their_key_and_day(spark):
    rows = [(f"{i % 9}", "A", i % 2 or None, dt.datetime(2011, 1, 1 + i % 3), 1, 0, i, dt.date(2011, 1, 1 + i % 3)) for i in range(200)]
    lines = spark.createDataFrame(rows, "invoice_no string, stock_code string, customer_id long, invoice_date timestamp, quantity long, "
                                        "_source_rank int, _row_seq long, date_id date")
    last = last_lines(lines)
    assert sorted(map(str, last.collect())) == sorted(map(str, keep_last(lines).collect()))
    assert last.sortWithinPartitions("date_id")._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_only_lines_of_the_issued_source_are_compared(spark):
    """Made-up fact lines of one day: one stays, one is new, one is gone; the other source's line only counts as revenue."""
    schema = daily_load.FACT_SCHEMA
    day = dt.date(2011, 1, 1)

    def lines(*found):
        return spark.createDataFrame([(no, "A", 1, day, dt.datetime(2011, 1, 1), "France", 1, price, price, False, source)
                                      for no, price, source in found], schema)

    before = lines(("1", 1.0, ECOMMERCE), ("2", 2.0, ECOMMERCE), ("9", 5.0, RETAIL))
    changes = daily_load._changed_lines(before, lines(("1", 1.5, ECOMMERCE), ("3", 3.0, ECOMMERCE), ("9", 5.0, RETAIL)), ECOMMERCE)
    assert [tuple(r) for r in changes.collect()] == [(day, 1, 1, 1, 9.5)]
