"""Six hand-built telemetry records followed through rollup, summary, score,
ranking, totals, the live view and alerts, against values worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import rollup, summary
from helpers import rows_by

T = "2024-01-01T"
# Telemetry records made up for the test, with hand-worked expected results.
# (batch, node, model, time, vram, kv hit, evictions, completed, ttft, throughput, gpu util, latency)
RECORDS = [
    (0, "vLLM-Node-01", "A100-80GB", "00:00:01", 88.0, 0.6, 0, 5, 400.0, 1500, 85.0, 30.0),
    (0, "vLLM-Node-01", "A100-80GB", "00:00:02", 94.96, 0.5, 12, 3, 460.0, 1400, 95.0, 36.0),
    (0, "vLLM-Node-02", "A100-40GB", "00:00:01", 25.0, 0.9, 0, 26, 180.0, 2200, 24.0, 10.0),
    (1, "vLLM-Node-01", "A100-80GB", "00:00:06", 90.0, 0.58, 0, 4, 410.0, 1481, 90.0, 35.0),
    (1, "vLLM-Node-02", "A100-40GB", "00:00:00.500000", 30.0, 0.84, 0, 24, 200.0, 2100, 30.0, 12.0),
    (1, "canary-01", "H100-80GB", "00:00:07", 95.0, 0.45, 20, 1, 480.0, 1300, 99.0, 40.0),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        (b, T + t, n, m, v, kv, ev, done, ttft, tp, util, lat)
        for b, n, m, t, v, kv, ev, done, ttft, tp, util, lat in RECORDS
    ]
    schema = (
        "batch_id long, timestamp string, instance_id string, gpu_model string, vram_usage_percent double, "
        "kv_cache_hit_rate double, kv_cache_evictions int, requests_completed int, ttft_ms double, "
        "throughput_tokens_s long, gpu_compute_util double, cpu_gpu_pipeline_latency_ms double"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def hist(records):
    return rollup.rollup_history(records).cache()


def test_rollup_rows(hist):
    assert hist.count() == 5
    r = hist.where("batch_id = 0 AND instance_id = 'vLLM-Node-01'").first()
    assert r.avg_throughput == 1450.0
    assert r.peak_vram_usage == 94.96
    assert r.avg_vram_usage == 91.48
    assert r.avg_pipeline_latency == 33.0
    assert r.avg_ttft_ms == 430.0
    assert r.avg_kv_hit_rate == 0.55
    assert r.kv_evictions_in_batch == 12
    assert r.avg_gpu_util == 90.0
    assert r.requests_completed == 8
    assert r.last_update_time == T + "00:00:02"


def test_arrival_ids_rank_within_batch(hist):
    ids = {(r.batch_id, r.instance_id): r.id for r in hist.collect()}
    assert ids[(1, "canary-01")] == (1 << 32) + 1
    assert ids[(1, "vLLM-Node-01")] == (1 << 32) + 2
    assert ids[(1, "vLLM-Node-02")] == (1 << 32) + 3
    assert ids[(0, "vLLM-Node-01")] == 1


EXPECTED = {
    "vLLM-Node-01": dict(gpu_model="A100-80GB", total_tokens=2931, avg_throughput=1465.5, vram_exceed_count=1,
                         vram_high_duration_min=0.1, peak_vram_usage=94.96, avg_vram_usage=90.74,
                         kv_eviction_count=1, total_kv_evictions=12, avg_kv_hit_rate=0.565, idle_duration_min=0.0,
                         avg_ttft_ms=420.0, max_ttft_ms=430.0, avg_pipeline_latency=34.0, avg_gpu_util=90.0,
                         total_requests_completed=12, record_count=2, data_start=T + "00:00:02",
                         data_end=T + "00:00:06", health_score=67.0),
    "vLLM-Node-02": dict(gpu_model="A100-40GB", total_tokens=4300, avg_throughput=2150.0, vram_exceed_count=0,
                         vram_high_duration_min=0.0, peak_vram_usage=30.0, avg_vram_usage=27.5,
                         kv_eviction_count=0, total_kv_evictions=0, avg_kv_hit_rate=0.87, idle_duration_min=0.1,
                         avg_ttft_ms=190.0, max_ttft_ms=200.0, avg_pipeline_latency=11.0, avg_gpu_util=27.0,
                         total_requests_completed=50, record_count=2, data_start=T + "00:00:00.500000",
                         data_end=T + "00:00:01", health_score=0.0),
    "canary-01": dict(gpu_model="H100-80GB", total_tokens=1300, avg_throughput=1300.0, vram_exceed_count=1,
                      vram_high_duration_min=0.1, peak_vram_usage=95.0, avg_vram_usage=95.0,
                      kv_eviction_count=1, total_kv_evictions=20, avg_kv_hit_rate=0.45, idle_duration_min=0.0,
                      avg_ttft_ms=480.0, max_ttft_ms=480.0, avg_pipeline_latency=40.0, avg_gpu_util=99.0,
                      total_requests_completed=1, record_count=1, data_start=T + "00:00:07",
                      data_end=T + "00:00:07", health_score=100.0),
}


def test_node_summary_and_score(hist):
    got = rows_by(summary.node_summary(hist), "instance_id")
    assert set(got) == set(EXPECTED)
    for node, exp in EXPECTED.items():
        for k, v in exp.items():
            assert got[node][k] == v, (node, k)


def test_results_survive_repartitioning(records):
    base = summary.node_summary(rollup.rollup_history(records))
    shuffled = summary.node_summary(rollup.rollup_history(records.repartition(7, F.rand(3))))
    assert sorted(base.collect()) == sorted(shuffled.collect())
