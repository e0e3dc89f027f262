"""Every job with a fixed answer against its DuckDB reference SQL, on the small and the odd data sets."""

import inspect

import pytest

from creatorlens.plans import jobs
from reference import compare, reference_sql, run_duckdb

_HELPERS = {"warehouse", "export", "executive_view", "campaign_view", "value_view", "audience_view", "growth_view"}
JOB_NAMES = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in _HELPERS
)
WITH_SQL = [name for name in JOB_NAMES if reference_sql(name) is not None]


def test_every_exact_job_has_reference_sql():
    without = set(JOB_NAMES) - set(WITH_SQL)
    assert without == {"approx_engagement_median", "approx_platform_influencer_counts", "dashboard_refresh", "warehouse_from_csv"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = data_dir / folder
    df = getattr(jobs, name)(spark, str(path))
    columns, expected = run_duckdb(path, reference_sql(name))
    assert df.columns == columns
    assert compare(df.collect(), expected) == []
