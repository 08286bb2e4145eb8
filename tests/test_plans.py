"""Plan shape of the feature table at cluster scale, under Spark's own defaults."""

from __future__ import annotations

import re

from tillcast.plans.panel_jobs import build_features
from tillcast.sources.tables import read_sales


def test_all_series_windows_share_one_shuffle(spark, odd_dir):
    conf = spark.conf
    wanted = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.requireAllClusterKeysForCoPartition": "true"}
    saved = {k: conf.get(k) for k in wanted}
    for k, v in wanted.items():
        conf.set(k, v)
    try:
        plan = build_features(read_sales(spark, odd_dir))._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            conf.set(k, v)
    main = plan.split("\nSubqueries")[0]
    series = re.findall(r"Exchange hashpartitioning\(store_id#\d+, item_id#\d+, \d+\)", main)
    assert len(series) == 1
    assert "Window" in main and "SortMergeJoin" not in main.split("BroadcastExchange")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
