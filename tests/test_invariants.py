"""Invariants across jobs, and dedup against a plain-Python keep-last on generated lines."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.operators import dedup
from ledgerlake.plans import gold, jobs, reports


def test_revenue_totals_agree(spark, odd):
    g = gold.gold_from_tables(spark, odd)
    total = g.fact.agg(F.sum(F.col("gross_revenue").cast("decimal(18,4)")).cast("double")).first()[0]
    sums = {
        "monthly": sum(r.ventas_netas for r in reports.monthly_net_sales(g.fact).collect()),
        "category": sum(r.total_revenue_bruto for r in reports.category_revenue_returns(g.fact, g.products).collect()),
        "customer_type": sum(r.total_revenue for r in reports.customer_type_behavior(g.fact, g.customers).collect()),
        "daily_product": sum(r.net_revenue for r in reports.daily_product_net_revenue(g.fact).collect()),
        "invoices": sum(r.net_revenue for r in reports.invoice_totals(g.fact).collect()),
    }
    for name, value in sums.items():
        assert math.isclose(value, total, rel_tol=1e-9), name


def test_dimension_keys_unique_and_joins_keep_rows(spark, odd):
    g = gold.gold_from_tables(spark, odd)
    n = g.fact.count()
    assert g.products.select("stock_code").distinct().count() == g.products.count()
    assert g.customers.select("customer_id").distinct().count() == g.customers.count()
    assert g.fact.join(g.products, "stock_code").count() == n
    assert g.fact.join(g.customers, "customer_id").count() == n
    counts = {(r.stage, r.source_dataset): r.n_rows for r in jobs.audit_row_counts(spark, odd).collect()}
    for s in gold.SOURCE_ORDER:
        assert counts[("read", s)] == counts[("valid", s)] + counts[("rejected", s)]
    assert counts[("after_dedup", "all")] == n


def test_dedup_is_idempotent(spark, odd):
    silver = gold.silver_from_tables(spark, odd)
    again = gold.unify_silver({"ecommerce_data": silver.withColumn("_row_seq", F.lit(0)).limit(0),
                               "online_retail": silver.withColumn("_row_seq", F.lit(0))})
    assert again.exceptAll(silver).count() == 0 and silver.exceptAll(again).count() == 0


line = st.tuples(st.integers(0, 1), st.sampled_from(["I1", "I2"]), st.sampled_from(["A", "B", None]),
                 st.integers(-1, 2), st.integers(0, 40), st.floats(0.5, 9.5, allow_nan=False))


@settings(max_examples=8, deadline=None)
@given(st.lists(line, min_size=1, max_size=40), st.integers(1, 5))
def test_keep_last_matches_plain_python(spark, rows, parts):
    data = [(src, inv, code, qty, seq, price) for src, inv, code, qty, seq, price in rows]
    df = spark.createDataFrame(data, "_source_rank int, invoice_no string, stock_code string, "
                                     "quantity int, _row_seq int, unit_price double").repartition(parts)
    got = sorted(map(str, dedup.keep_last(df, key=("invoice_no", "stock_code", "quantity"),
                                          order=("_source_rank", "_row_seq"))
                 .select("invoice_no", "stock_code", "quantity", "_source_rank", "_row_seq").collect()))
    best = {}
    for src, inv, code, qty, seq, price in data:
        k = (inv, code, qty)
        if k not in best or (src, seq) > best[k]:
            best[k] = (src, seq)
    from pyspark.sql import Row
    expected = sorted(str(Row(invoice_no=k[0], stock_code=k[1], quantity=k[2], _source_rank=v[0], _row_seq=v[1]))
                      for k, v in best.items())
    assert got == expected
