"""Physical plans of the batch jobs: no Python in the hot path, no single-partition shuffles of
growing data, and filters and column pruning pushed into the Parquet scan."""

import pytest

from ledgerlake.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas")

# Jobs whose plans are pure JVM operators. Top-k reports sort through TakeOrderedAndProject,
# which keeps k rows per partition, so they need no single-partition exchange either.
PURE = [
    "monthly_net_sales", "category_revenue_returns", "top_products_by_revenue",
    "top_products_by_return_rate", "country_tickets", "country_tickets_all",
    "customer_type_behavior", "undescribed_products", "monthly_category_net_sales",
    "country_monthly_net_sales", "daily_net_sales", "customer_type_monthly",
    "top_customers_by_revenue", "invoice_totals", "daily_product_net_revenue",
    "guest_share_by_country", "latest_valid_description", "invoice_attribute_conflicts",
    "country_variants", "stock_code_collisions", "source_overlap", "duplicate_price_conflicts",
    "reject_log_repeats", "profile_column_overview", "profile_value_frequencies",
    "profile_correlation", "customer_cohorts",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unbounded_single_partitions(plan: str) -> list[str]:
    """Single-partition exchanges that do not feed a keyless (global) aggregate.

    A global aggregate merges one partial row per partition, so its exchange is bounded.
    """
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            parent = lines[i - 1] if i > 0 else ""
            if "Aggregate(keys=[]" not in parent:
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("name", PURE)
def test_no_python_and_no_single_partition(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not _unbounded_single_partitions(plan), name


def test_scans_prune_columns_and_push_filters(spark, sf001):
    plan = _plan(jobs.monthly_net_sales(spark, sf001))
    assert "Description" not in plan.split("FileScan")[1].split("]")[0]
    assert "PushedFilters" in plan
    rejects = _plan(jobs.reject_reason_summary(spark, sf001))
    assert "PushedFilters" in rejects


def test_dedup_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.monthly_net_sales(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2
