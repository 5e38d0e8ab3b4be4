"""Physical plans: no Python in the hot path, filters and columns pushed into the
scan, and no single-partition window over unbounded input."""

from __future__ import annotations

import re

from fleetscope.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, small_dir):
    for name in ("fleet_health_from_telemetry", "fleet_health_from_files", "padded_series", "summary_report",
                 "live_poll_cycle", "history_json_export"):
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name


def test_node_filter_and_columns_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.node_trend(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(instance_id,vLLM-Node-000000\)", text)
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
    assert "batch_id" not in scanned and "avg_gpu_util" not in scanned and "last_update_time" in scanned


def test_top_k_is_distributed(spark, small_dir):
    text = plan_text(jobs.recent_rows(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_per_node_top_n_limits_before_the_shuffle(spark, small_dir):
    df = jobs.last_n_per_node(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text or "WindowGroupLimit" in final


def test_rollup_aggregates_partially_before_the_shuffle(spark, small_dir):
    df = jobs.new_history_rows(spark, small_dir)
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    assert "partial_sum" in text
