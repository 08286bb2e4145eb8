"""Every query with a DuckDB statement matches it on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tillcast.plans import baseline_jobs as bj
from tillcast.plans import panel_jobs as pj
from tillcast.plans import quality_jobs as qj
from tillcast.plans import report_jobs as rj


def test_exact_duplicates_removed(spark, odd_dir):
    out = qj.remove_exact_duplicates(spark, odd_dir)
    assert_same(out, odd_dir, qj.REMOVE_EXACT_DUPLICATES_SQL)


@pytest.mark.parametrize("job,sql", [
    (bj.naive_baseline_by_horizon, bj.NAIVE_BASELINE_BY_HORIZON_SQL),
    (pj.split_cutoff_date, pj.SPLIT_CUTOFF_DATE_SQL),
    (rj.describe_numeric, rj.DESCRIBE_NUMERIC_SQL),
], ids=["naive_baseline_by_horizon", "split_cutoff_date", "describe_numeric"])
def test_matches_duckdb_on_small_scale(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)
