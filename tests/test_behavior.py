"""Customer scores, traced returns, product pairs, sequence gaps and the quality gate."""

import datetime as dt

import pytest

from ledgerlake.operators import gate, sequences, star
from ledgerlake.plans import behavior, behavior_sql, gold, jobs, report_sql, reports
from ledgerlake.sinks.tables import Warehouse
from pyspark.sql import functions as F
from tests.oracle import assert_same

FACT = ("invoice_no string, stock_code string, customer_id long, exact_timestamp timestamp, quantity long, "
        "unit_price double")


def fact(spark, rows):
    """A fact from (invoice, code, customer, day of the year, quantity, price) rows made up for the test."""
    lines = [(i, s, c, dt.datetime(2011, 1, 1, 12) + dt.timedelta(d - 1), q, p) for i, s, c, d, q, p in rows]
    return spark.createDataFrame(lines, FACT).withColumns({
        "date_id": F.to_date("exact_timestamp"), "is_return": F.col("quantity") <= 0,
        "gross_revenue": F.col("quantity") * F.col("unit_price")})


@pytest.mark.parametrize("name", ["customer_rfm", "returned_purchases", "product_affinity", "cohort_return_share"])
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_job_matches_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    assert assert_same(getattr(jobs, name)(spark, folder), folder, getattr(behavior_sql, name.upper() + "_SQL")) > 0


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_revenue_drivers_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert assert_same(jobs.monthly_revenue_drivers(spark, folder), folder, report_sql.MONTHLY_REVENUE_DRIVERS_SQL) > 0


def test_equal_customers_get_equal_scores(spark):
    rows = [(str(c), "A", c, 1 + c, 1, 2.0) for c in range(1, 6)] + [("9", "A", -1, 20, 1, 1.0), ("10", "A", 7, 3, -1, 1.0)]
    scored = {r.customer_id: r for r in behavior.customer_rfm(behavior.customer_activity(fact(spark, rows))).collect()}
    assert {c: r.r_score for c, r in scored.items()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5}
    assert {(r.f_score, r.m_score) for r in scored.values()} == {(1, 1)} and scored[5].recency_days == 14
    assert behavior.customer_rfm(behavior.customer_activity(fact(spark, rows).limit(0))).collect() == []


def test_a_return_follows_the_latest_purchase(spark):
    rows = [("1", "A", 7, 1, 5, 1.0), ("3", "A", 7, 4, 2, 1.5), ("2", "A", 7, 4, 9, 1.2), ("4", "A", 7, 6, 1, 9.0),
            ("C5", "A", 7, 4, -2, 1.5), ("C6", "B", 7, 4, -1, 1.0), ("C7", "A", -1, 5, -1, 1.0), ("C8", "A", 8, 9, -1, 1.0)]
    traced = {r.invoice_no: (r.sale_invoice_no, r.sale_quantity, r.days_to_return)
              for r in behavior.returned_purchases(fact(spark, rows)).collect()}
    assert traced == {"C5": ("3", 2, 0), "C6": (None, None, None), "C8": (None, None, None)}


def test_returns_count_for_the_month_of_their_purchase(spark):
    rows = [("1", "A", 7, 1, 4, 10.0), ("C2", "A", 7, 3, -1, 10.0), ("C3", "A", 7, 40, -2, 9.0), ("C4", "B", 7, 41, -2, 9.0),
            ("C5", "A", -1, 5, -1, 9.0), ("6", "B", 8, 60, 1, 5.0)]
    shares = sorted(tuple(r) for r in behavior.cohort_return_share(fact(spark, rows)).collect())
    assert shares == [(2011, 1, 0, 40.0, 10.0, 0.25), (2011, 1, 1, 40.0, 18.0, 0.45), (2011, 3, 0, 5.0, 0.0, 0.0)]


def test_effects_add_up_to_the_change(spark):
    rows = [("1", "A", 7, 1, 4, 10.0), ("2", "B", 7, 2, 1, 7.0), ("3", "A", 7, 35, 6, 11.0), ("4", "C", 7, 36, 1, 3.0), ("C5", "C", 7, 37, -1, 2.0),
            ("6", "A", 7, 100, 1, 1.0)]
    drivers = sorted(tuple(r) for r in reports.monthly_revenue_drivers(fact(spark, rows)).collect())
    assert drivers == [(2011, 1, 0.0, 0.0, 47.0, 0.0, 0.0, 47.0), (2011, 2, 20.0, 6.0, 3.0, -7.0, -2.0, 20.0),
                       (2011, 4, 0.0, 0.0, 1.0, 0.0, 0.0, 1.0)]


def test_pairs_count_each_basket_once(spark):
    rows = [("1", "A", 1, 1, 1, 1.0), ("1", "A", 1, 1, 2, 1.0), ("1", "B", 1, 1, 1, 1.0), ("2", "A", 1, 1, 1, 1.0), ("3", "C", 1, 1, 1, 1.0),
            ("4", "B", 1, 1, -1, 1.0)]
    pairs = {(r.antecedent, r.consequent): tuple(r)[2:] for r in behavior.product_affinity(behavior.baskets(fact(spark, rows))).collect()}
    assert pairs == {("A", "B"): (1, 1 / 3, 0.5, 1.5), ("B", "A"): (1, 1 / 3, 1.0, 1.5)}


def test_gaps_lie_between_the_ends_of_each_sequence(spark):
    far = 10 ** 17
    texts = [("x", t) for t in ("5", " c6 ", "A9", "C", "12x", None, "9", "0000011", str((1 << 20) + 3), str(far))] + [("y", "7"), ("y", "8")]
    numbers = spark.createDataFrame(texts, "e string, t string").select("e", sequences.invoice_number(F.col("t")).alias("n"))
    runs = sorted(tuple(r) for r in sequences.missing_runs(numbers, "e", "n").collect())
    assert [r[:3] for r in runs] == [("x", 7, 8), ("x", 10, 10), ("x", 12, (1 << 20) + 2), ("x", (1 << 20) + 4, far - 1)]
    assert [r[3] for r in runs][:2] == [2, 1]


def test_gaps_of_all_exports(spark, sf001):
    found = {}
    for r in jobs.invoice_gaps(spark, sf001).collect():
        found.setdefault(r.export_name, set()).update(range(r.first_missing, r.last_missing + 1))
    loaded = {"ecommerce_data": spark.read.parquet(f"{sf001}/ecommerce_data.parquet").select("InvoiceNo"),
              "/landing/online_retail/": jobs.ingest_bronze_retail(spark, sf001).select("invoice_no")}
    for name, invoices in loaded.items():
        held = {int(r[0].strip().lstrip("CcAa")) for r in invoices.collect() if r[0]}
        assert found.get(name, set()) == set(range(min(held), max(held))) - held


def test_gold_with_a_failing_check_is_not_published(spark, scratch, sf001):
    silver = gold.silver_from_tables(spark, sf001)
    built = gold.gold_from_silver(silver)
    none = spark.createDataFrame([("A",)], "stock_code string")
    wh = Warehouse(spark, scratch)

    def checked(fact_rows, products):
        checks = gate.gold_checks(fact_rows, products, built.customers, none)
        return {r.check_name: r.n_failed for r in checks.collect()}, gate.publish(wh, {"fact_sales": fact_rows}, checks)

    def current():
        return wh.read("gold", "fact_sales").count()

    failed, published = checked(built.fact, built.products)
    assert published and not any(failed[c] for c in ("line_unique", "product_unique", "product_known", "price_positive"))
    first = current()
    assert first == built.fact.count()
    one = built.products.orderBy("stock_code").limit(1)
    lost = built.fact.join(one, "stock_code", "left_semi").count()
    failed, published = checked(built.fact, built.products.exceptAll(one))
    assert not published and failed["product_known"] == lost > 0 and current() == first
    doubled, published = checked(built.fact.union(built.fact.limit(2)), built.products)
    assert not published and doubled["line_unique"] == 2 and current() == first
    assert checked(built.fact.where("stock_code <> 'POSTAGE'"), built.products)[1] and current() < first


def test_the_gate_returns_every_check(spark, odd):
    rows = {r.check_name: r for r in jobs.gold_quality_gate(spark, odd).collect()}
    products = star.dim_products(gold.silver_from_tables(spark, odd))
    assert len(rows) == 9 and rows["product_described"].n_checked == products.count()
    assert rows["description_consistent"].n_failed == jobs.inconsistent_descriptions(spark, odd).count()
