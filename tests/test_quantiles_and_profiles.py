"""Exact quantiles against numpy, the sampled and approximate profiles, and profile edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import profiling
from ledgerlake.operators.quantiles import exact_quantiles
from ledgerlake.plans import jobs


@pytest.mark.parametrize("accuracy, band_limit", [(50, 2_000_000), (10000, 2_000_000), (50, 40)])
def test_exact_quantiles_match_numpy(spark, accuracy, band_limit):
    rng = np.random.default_rng(7)
    groups = {"a": rng.normal(size=3000), "b": rng.integers(0, 20, size=2500).astype(float),
              "c": np.array([5.0]), "d": np.array([1.0, 2.0, 3.0, 4.0])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    got = {(r.g, r.p): r.q for r in
           exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy, band_limit=band_limit).collect()}
    for g, vals in groups.items():
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)
    assert [got[("d", p)] for p in (0.25, 0.5, 0.75)] == [1.75, 2.5, 3.25]


def test_correlation_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 1.0, 3.0), (2.0, 2.0, 3.0), (3.0, 3.0, 3.0), (4.0, None, 3.0)],
                               "x double, y double, k double")
    r = {(x.col_a, x.col_b): x.r for x in profiling.profile_correlation(df, "t").collect()}
    assert r[("x", "y")] == pytest.approx(1.0) and r[("y", "x")] == pytest.approx(1.0)
    assert r[("x", "k")] is None and r[("k", "k")] is None and r[("x", "x")] == 1.0


def test_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 2.0, "a"), (None, 2.0, "a")], "e double, c double, s string")
    desc = {r.column_name: r for r in profiling.profile_describe(df, "t").collect()}
    assert desc["e"]["count"] == 0 and desc["e"].mean is None
    hist = profiling.profile_histogram(df, "t").collect()
    assert [(h.column_name, h.bin, h.lower, h.upper, h.n) for h in hist] == [("c", 1, 2.0, 2.0, 2)]
    alerts = {(a.column_name, a.alert) for a in profiling.profile_alerts(df, "t").collect()}
    assert ("c", "constant") in alerts and ("e", "missing") in alerts and ("s", "constant") in alerts


def test_numeric_sample_is_exact_and_repeatable(spark, odd):
    a = jobs.profile_numeric_sample(spark, odd, n=500, seed=3)
    b = jobs.profile_numeric_sample(spark, odd, n=500, seed=3)
    rows = a.collect()
    assert sorted(map(str, rows)) == sorted(map(str, b.collect()))
    assert len(rows) == 1000 and len({(r.table_name, r._row_seq) for r in rows}) == 1000
    retail = spark.read.parquet(f"{odd}/online_retail.parquet").select(
        "_row_seq", F.col("Quantity").alias("r_qty"), F.col("index").alias("r_idx"))
    picked = a.where(F.col("table_name") == "online_retail")
    joined = picked.join(retail, "_row_seq")
    assert joined.where((F.col("quantity") != F.col("r_qty")) |
                        (F.col("source_index") != F.col("r_idx"))).count() == 0
    assert joined.count() == 500
    small = jobs.profile_numeric_sample(spark, odd, n=10 ** 9)
    distinct = spark.read.parquet(f"{odd}/ecommerce_data.parquet").select("_row_seq").distinct().count()
    assert small.where(F.col("table_name") == "ecommerce_data").count() == distinct


def test_approximate_profiles_within_bounds(spark, odd):
    exact = {(r.table_name, r.column_name): r for r in jobs.profile_describe(spark, odd).collect()}
    for r in jobs.approx_profile_describe(spark, odd).collect():
        e = exact[(r.table_name, r.column_name)]
        assert (r["count"], r["min"], r["max"]) == (e["count"], e["min"], e["max"])
        assert r.mean == pytest.approx(e.mean)
    ov = {(r.table_name, r.column_name): r for r in jobs.profile_column_overview(spark, odd).collect()}
    for r in jobs.approx_column_overview(spark, odd).collect():
        e = ov[(r.table_name, r.column_name)]
        assert r.n_missing == e.n_missing
        if e.n_distinct < 100:
            assert r.n_distinct == e.n_distinct
        else:
            assert abs(r.n_distinct - e.n_distinct) <= 0.05 * e.n_distinct
    exact_t = {r.country: r for r in jobs.country_tickets_all(spark, odd).collect()}
    for r in jobs.approx_country_tickets(spark, odd).collect():
        e = exact_t[r.country]
        assert abs(r.total_transacciones - e.total_transacciones) <= 0.02 * e.total_transacciones + 1


def test_large_sample_uses_threshold_bisection(spark, monkeypatch):
    monkeypatch.setattr(profiling, "TOPK_SAMPLE_LIMIT", 10)
    df = spark.range(0, 5000).withColumnRenamed("id", "_row_seq")
    got = {r._row_seq for r in profiling.seeded_sample(df, n=321, seed=9).collect()}
    monkeypatch.setattr(profiling, "TOPK_SAMPLE_LIMIT", 10 ** 6)
    ref = {r._row_seq for r in profiling.seeded_sample(df, n=321, seed=9).collect()}
    assert len(got) == 321 and got == ref


def test_double_text_has_no_exponent_in_plain_range(spark):
    vals = [1.0, 0.52, 20009.0, 12345678.9, 10000000.0, 123456789012345.0, 2.5e16]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r.t for r in df.select(profiling.double_text(F.col("v")).alias("t")).collect()]
    assert got == ["1.0", "0.52", "20009.0", "12345678.9", "10000000.0", "123456789012345.0", "2.5E16"]


def test_the_full_profile_counts_each_table_once(spark, sf001, scratch, monkeypatch):
    """Four made-up lines per table, with the expected figures worked out by hand."""
    lines = {"quantity": [1, 1, 3, 5], "description": ["MUG", "MUG", None, "JUG SET"]}
    for name in ("ecommerce_data", "online_retail"):
        schema = spark.read.parquet(f"{sf001}/{name}.parquet").schema
        rows = [tuple(lines[f.name.lower()][i] if f.name.lower() in lines else i if f.name == "_row_seq" else None
                      for f in schema) for i in range(4)]
        for field in schema:
            field.nullable = True
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    counted, plain = [], profiling.value_counts
    monkeypatch.setattr(profiling, "value_counts", lambda df, table: counted.append(table) or plain(df, table))
    report = jobs.full_profile_report(spark, scratch).collect()
    assert sorted(counted) == ["ecommerce_data", "online_retail"]
    for table in counted:
        found = {(r.section, r.column_name.lower(), r.metric): r.value for r in report if r.table_name == table}
        expected = {
            ("overview", "quantity", "n_distinct"): "3", ("overview", "quantity", "n_unique"): "2",
            ("overview", "description", "n_missing"): "1", ("overview", "description", "share_missing"): "0.25",
            ("numeric_detail", "quantity", "total"): "10.0", ("numeric_detail", "quantity", "mad"): "1.0",
            ("value_frequencies", "quantity", "common:1:value"): "1", ("value_frequencies", "quantity", "common:1:n"): "2",
            ("value_frequencies", "description", "largest:1:value"): "MUG",
            ("histogram", "quantity", "1:n"): "2", ("histogram", "quantity", "26:n"): "1", ("histogram", "quantity", "50:n"): "1",
            ("text_lengths", "description", "median_length"): "3.0", ("text_lengths", "description", "max_length"): "7",
            ("alerts", "description", "missing:flag"): "true"}
        assert {k: found.get(k) for k in expected} == expected
        assert sum(int(v) for (section, column, metric), v in found.items()
                   if section == "histogram" and column == "quantity" and metric.endswith(":n")) == 4


def test_details_from_counted_values_equal_those_from_rows(spark, monkeypatch):
    """Made-up values: repeated, unique, negative, infinite and missing ones."""
    rows = [(i, i % 7 - 3, [0.5, -0.0, float("inf"), float("nan"), None, 2.25][i % 6], "x" * (i % 5), None) for i in range(101)]
    df = spark.createDataFrame(rows, "id long, few int, price double, name string, none string")
    counted = profiling.value_counts(df, "t").cache()

    def sections(**given):
        return [sorted(map(tuple, part(df, "t", **given).collect()), key=str)
                for part in (profiling.profile_numeric_detail, profiling.profile_text_lengths)]

    plain = sections()
    monkeypatch.setattr(profiling, "COUNTED_VALUES", 50)
    assert sections(counted=counted) == plain
    monkeypatch.setattr(profiling, "COUNTED_VALUES", 1000)
    monkeypatch.setattr(profiling, "exact_quantiles", None)  # rows are not sorted again
    assert sections(counted=counted) == plain
