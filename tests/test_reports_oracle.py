"""Every report job against its SQL statement, over the test tables."""

import pytest

from ledgerlake.plans import jobs, report_sql
from tests.oracle import assert_same

UNORDERED = [
    "category_product_counts", "country_tickets_all", "customer_type_behavior",
    "undescribed_products_all", "unique_product_codes", "monthly_category_net_sales",
    "country_monthly_net_sales", "monthly_return_rate", "daily_net_sales",
    "customer_type_monthly", "country_return_rates", "invoice_totals",
    "daily_product_net_revenue", "guest_share_by_country", "latest_valid_description",
    "unify_silver", "fact_sales", "dim_products", "dim_customers", "transform_ecommerce",
    "transform_retail", "customer_cohorts", "monthly_source_coverage",
    "country_monthly_return_value",
]
ORDERED = [
    "monthly_net_sales", "category_revenue_returns", "top_products_by_revenue",
    "top_products_by_return_rate", "country_tickets", "undescribed_products",
    "top_customers_by_revenue",
]


@pytest.mark.parametrize("name", UNORDERED + ORDERED)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    sql = getattr(report_sql, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, folder), folder, sql, ordered=name in ORDERED)


def test_join_and_rollup_paths_agree(spark, odd):
    """Product reports over stored gold (fact joined to products) equal the silver rollup."""
    from ledgerlake.plans import gold, reports
    g = gold.gold_from_tables(spark, odd)
    lines = reports.product_lines_from_silver(gold.silver_from_tables(spark, odd))
    pairs = [
        (reports.category_revenue_returns(g.fact, g.products), reports.category_revenue_returns(None, None, lines)),
        (reports.top_products_by_revenue(g.fact, g.products, k=None),
         reports.top_products_by_revenue(None, None, k=None, lines=lines)),
        (reports.top_products_by_return_rate(g.fact, g.products, k=None),
         reports.top_products_by_return_rate(None, None, k=None, lines=lines)),
        (reports.undescribed_products(g.fact, g.products, k=None),
         reports.undescribed_products(None, None, k=None, lines=lines)),
    ]
    for joined, rolled in pairs:
        assert sorted(joined.collect(), key=str) == sorted(rolled.collect(), key=str)
