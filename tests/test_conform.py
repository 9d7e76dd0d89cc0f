"""Cleaning, price checks, dedup and gold rules on small made-up lines, odd rows included."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import conform, dedup, star
from ledgerlake.plans import gold, reports

RAW = ("InvoiceNo string, StockCode string, Description string, Quantity bigint, "
       "InvoiceDate string, UnitPrice double, CustomerID double, Country string, _row_seq bigint")


def _lines(spark, rows):
    return spark.createDataFrame(rows, RAW)


def _one(spark, **over):
    base = dict(InvoiceNo="1", StockCode="A1", Description="MUG", Quantity=1,
                InvoiceDate="2010-12-01 08:26:00", UnitPrice=1.0, CustomerID=17850.0,
                Country="France", _row_seq=1)
    base.update(over)
    return _lines(spark, [tuple(base[k] for k in base)])


def test_headers_are_harmonised(spark):
    df = spark.createDataFrame([("1", 2.0, 3.0, 4, "x")], "Invoice string, Price double, `Customer ID` double, "
                                                          "Index bigint, Channel string")
    assert conform.harmonize_columns(df).columns == ["invoice_no", "unit_price", "customer_id", "channel"]


@pytest.mark.parametrize("text, expected", [
    ("12/1/2010 8:26", dt.datetime(2010, 12, 1, 8, 26)),
    ("2010-12-01T23:30:00-05:00", dt.datetime(2010, 12, 2, 4, 30)),
    ("2010-12-01 08:26:00", dt.datetime(2010, 12, 1, 8, 26)),
])
def test_invoice_time_is_utc(spark, text, expected):
    valid, _ = conform.conform_source(_one(spark, InvoiceDate=text), "ecommerce_data")
    r = valid.select("invoice_date", F.to_date("invoice_date").alias("d")).first()
    assert r.invoice_date == expected and r.d == expected.date()


def test_unparseable_time_fails(spark):
    valid, _ = conform.conform_source(_one(spark, InvoiceDate="soon"), "ecommerce_data")
    with pytest.raises(Exception, match="Unparseable invoice time"):
        valid.collect()


def test_text_cleaning(spark):
    rows = [("1", "\ta 1\xa0", "straße", 1, "1/2/2011 3:04", 1.0, None, "UK", 1),
            ("1", None, "  ", 1, "1/2/2011 3:04", 1.0, float("nan"), "UK", 2),
            ("1", "b", None, 1, "1/2/2011 3:04", 1.0, 17850.9, "UK", 3)]
    valid, _ = conform.conform_source(_lines(spark, rows), "ecommerce_data")
    got = {r["_row_seq"]: r for r in valid.collect()}
    assert (got[1].stock_code, got[1].description) == ("A 1", "STRASSE")
    assert (got[2].stock_code, got[2].description) == ("NONE", "")
    assert (got[3].stock_code, got[3].description) == ("B", None)
    assert [(got[i].customer_id, got[i].is_guest_customer) for i in (1, 2, 3)] == \
        [(-1, True), (-1, True), (17850, False)]


def test_null_description_option(spark):
    valid, _ = conform.conform_source(_one(spark, Description=None), "ecommerce_data", null_description="NONE")
    assert valid.first().description == "NONE"


def test_customer_text_keeps_registered(spark):
    df = spark.createDataFrame([("17850.0",)], "c string")
    from ledgerlake.functions.numeric import customer_key, is_guest
    r = df.select(customer_key(F.col("c")).alias("k"), is_guest(F.col("c")).alias("g")).first()
    assert (r.k, r.g) == (17850, False)


def test_returns_and_prices(spark):
    rows = [("1", "A", "X", q, "1/2/2011 3:04", p, 1.0, "UK", i)
            for i, (q, p) in enumerate([(-2, 1.0), (0, 1.0), (1, 1.0), (None, 1.0), (1, 0.0), (1, -1.5),
                                        (1, None), (1, float("nan")), (1, 0.001)])]
    valid, rejected = conform.conform_source(_lines(spark, rows), "ecommerce_data",
                                             run_time=dt.datetime(2011, 12, 10, 6, tzinfo=dt.timezone.utc))
    v = {r["_row_seq"]: r for r in valid.collect()}
    assert [v[i].is_return for i in range(4)] == [True, True, False, False]
    assert sorted(v) == [0, 1, 2, 3, 8]
    rej = rejected.collect()
    assert sorted(r["_row_seq"] for r in rej) == [4, 5, 6, 7]
    assert {r.rejection_reason for r in rej} == {conform.REJECTION_REASON}
    assert {r.rejection_date for r in rej} == {dt.datetime(2011, 12, 10, 6)}


def _valid(spark, rows, source):
    return conform.conform_source(_lines(spark, rows), source)[0]


def test_keep_last_across_and_within_sources(spark):
    key = ("1", "A", "X", 2, "1/2/2011 3:04")
    eco = [key + (1.0, 5.0, "UK", 10), key + (1.5, 5.0, "UK", 30)]
    ret = [key + (2.0, 5.0, "UK", 1)]
    twice = [("2", "B", "Y", 1, "1/2/2011 3:04", 1.0, None, "UK", 5),
             ("2", "B", "Y", 1, "1/2/2011 3:04", 3.0, None, "UK", 6),
             ("2", "B", "Y", 1, "1/2/2011 3:04", 0.0, None, "UK", 7)]
    v_eco = _valid(spark, eco + twice, "ecommerce_data")
    v_ret = _valid(spark, ret, "online_retail")
    for parts in (1, 3, 7):
        merged = gold.unify_silver({"ecommerce_data": v_eco.repartition(parts),
                                    "online_retail": v_ret.repartition(parts)})
        got = {r.invoice_no: r.unit_price for r in merged.collect()}
        # The retail copy wins; within a source the later valid row wins over a later reject.
        assert got == {"1": 2.0, "2": 3.0}


def test_dimensions_and_categories(spark):
    rows = [("1", "P1", "ZINC POT", 1, "1/2/2011 3:04", 1.0, 1.0, "UK", 1),
            ("2", "P1", "ASH POT", 1, "2/2/2011 3:04", 1.0, 1.0, "UK", 2),
            ("3", "P2", "PAPER BAG", 1, "1/2/2011 3:04", 1.0, None, "UK", 3),
            ("3", "P3", "USB PEN", 1, "1/2/2011 3:04", 1.0, None, "UK", 4),
            ("3", "P4", "BALLOON", 1, "1/2/2011 3:04", 1.0, None, "UK", 5),
            ("3", "P5", "OPENER", 1, "1/2/2011 3:04", 1.0, None, "UK", 6),
            ("3", "P6", None, 1, "1/2/2011 3:04", 1.0, None, "UK", 7)]
    silver = gold.unify_silver({"ecommerce_data": _valid(spark, rows, "ecommerce_data"),
                                "online_retail": _valid(spark, rows[:0], "online_retail")})
    prods = {r.stock_code: (r.description, r.category) for r in star.dim_products(silver).collect()}
    assert prods["P1"][0] == "ZINC POT"
    assert [prods[c][1] for c in ("P2", "P3", "P4", "P5", "P6")] == \
        ["Ropa y Accesorios", "Electrónica", "Deportes", "Papelería", "Hogar y Decoración"]
    latest = {r.stock_code: r.description for r in star.latest_valid_description(silver).collect()}
    assert latest["P1"] == "ASH POT" and latest["P6"] is None
    cust = star.dim_customers(silver).collect()
    assert sorted((r.customer_id, r.customer_type) for r in cust) == [(-1, "Guest"), (1, "Registered")]


def test_report_thresholds_and_ties(spark):
    rows, seq = [], 0
    for code, desc, n in (("C50", "FIFTY", 50), ("C51", "FIFTY ONE", 51), ("D1", "SHARED", 3), ("D2", "SHARED", 3)):
        for i in range(n):
            seq += 1
            rows.append((f"I{seq}", code, desc, -1 if i == 0 else 1, "1/2/2011 3:04", 1.0, 1.0, "UK", seq))
    for k in range(11):
        seq += 1
        rows.append((f"J{seq}", f"E{k:02d}", f"EQUAL {k:02d}", 1, "1/2/2011 3:04", 100.0, 1.0, "UK", seq))
    silver = gold.unify_silver({"ecommerce_data": _valid(spark, rows, "ecommerce_data"),
                                "online_retail": _valid(spark, rows[:0], "online_retail")})
    g = gold.gold_from_silver(silver)
    rate = [r.description for r in reports.top_products_by_return_rate(g.fact, g.products).collect()]
    assert rate == ["FIFTY ONE"]
    top = [r.description for r in reports.top_products_by_revenue(g.fact, g.products).collect()]
    assert top == [f"EQUAL {k:02d}" for k in range(10)]
    shared = [r for r in reports.top_products_by_revenue(g.fact, g.products, k=None).collect()
              if r.description == "SHARED"]
    assert len(shared) == 1 and math.isclose(shared[0].revenue_neto, 2.0)


def test_slash_time_with_seconds(spark):
    valid, _ = conform.conform_source(_one(spark, InvoiceDate="1/2/2011 3:04:05"), "ecommerce_data")
    assert valid.first().invoice_date == dt.datetime(2011, 1, 2, 3, 4, 5)
