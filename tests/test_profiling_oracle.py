"""Bronze profiles against their SQL statements, and properties of the sampled and
approximate profiles."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import profiling_sql
from ledgerlake.plans import jobs
from tests.oracle import assert_same

NAMES = [
    "profile_shape", "profile_dtypes", "profile_describe", "profile_numeric_detail",
    "profile_histogram", "profile_text_lengths", "profile_column_overview",
    "profile_value_frequencies", "profile_correlation", "profile_alerts",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_profile_matches_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    sql = getattr(profiling_sql, name.upper() + "_SQL")
    assert_same(getattr(jobs, name)(spark, folder), folder, sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_profile_nulls_ordered(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(jobs.profile_nulls(spark, folder), folder, profiling_sql.PROFILE_NULLS_SQL, ordered=True)
