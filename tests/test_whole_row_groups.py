"""Grouping by whole rows, and what its tasks hold in memory."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.fixtures import sales_rows
from tillcast.operators import profile as pf
from tillcast.operators import quality as qa


def repeated(spark):
    """Made-up records: two equal ones, where 0.0 and -0.0 are equal too, and a third with other units."""
    day = {"date": dt.date(2025, 1, 1), "store_id": "A", "item_id": "x", "record_id": 1}
    return sales_rows(spark, [{**day, "revenue": 0.0}, {**day, "revenue": -0.0}, {**day, "revenue": 0.0, "units_sold": 2}])


@pytest.mark.parametrize("job", [pf.duplicate_count, qa.remove_exact_duplicates, qa.record_id_conflicts])
def test_rows_are_not_grouped_before_their_shuffle(spark, job):
    plan = job(repeated(spark))._jdf.queryExecution().executedPlan().toString()
    after, before = plan.rsplit("Exchange hashpartitioning", 1)  # the plan starts with its last step
    assert "Aggregate" in after and "Aggregate" not in before


def test_equal_rows_meet(spark):
    rows = repeated(spark).repartition(3)
    assert tuple(pf.duplicate_count(rows).first()) == (3, 2, 1)
    assert qa.remove_exact_duplicates(rows).count() == 2
    found = qa.record_id_conflicts(rows).first()
    assert (found.versions, found.copies, found.units_values) == (2, 3, [1, 2])


def test_distinct_values_of_every_type_are_counted_without_text(spark):
    rows = spark.createDataFrame(
        [(1, 0.0, "a", dt.date(2025, 1, 1), True), (2, -0.0, "A", dt.date(2025, 1, 2), True), (2, float("nan"), "a ", None, False),
         (None, float("nan"), None, None, None), (3, 1.5, "a", dt.date(2025, 1, 1), None)],
        "i int, d double, s string, day date, b boolean")
    counts = pf.distinct_counts(rows)
    assert {r.column_name: r.distinct_values for r in counts.collect()} == {"i": 3, "d": 3, "s": 3, "day": 2, "b": 2}
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"cast\(b#\d+ as string\)", plan) and not re.search(r"cast\((i|d|day)#\d+ as string\)", plan)
