"""Drift, incidents, latency, capacity and clean telemetry on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetscope.operators import fleet_trends
from fleetscope.operators.dedup import first_landed
from fleetscope.plans import jobs
from fleetscope.sources import sinks
from tests.helpers import history, landed

HOUR = dt.datetime(2026, 11, 1, 23, 30, tzinfo=dt.timezone.utc)


def test_drift_between_the_two_newest_summaries(spark):
    at = [HOUR + dt.timedelta(days=d) for d in range(3)]
    rows = [
        (1, "a", 50.0, 9, 9, 9, None, at[0]), (2, "a", 20.0, 1, 0, 3, 199.0, at[1]), (3, "a", 99.0, 1, 1, 1, 1.0, at[1]),
        (9, "a", 20.5, 1, 0, 3, 250.0, at[1]), (4, "a", 30.1, 2, 1, 4, 205.5, at[2]), (5, "b", 1.0, 0, 0, 0, None, at[2]),
    ]
    snapshots = spark.createDataFrame(rows, "id long, instance_id string, health_score double, vram_exceed_count long, kv_eviction_count long, record_count long, avg_ttft_ms double, computed_at timestamp")
    got = {r[0]: tuple(r)[1:] for r in fleet_trends.summary_drift(snapshots).collect()}
    assert got == {"a": (20.5, 30.1, 9.6, 10.0, 7.5, -4.45), "b": (None, 1.0, None, None, None, None)}


def test_incidents_end_with_a_calm_or_unknown_batch(spark):
    peaks = [(1, 95.0), (2, 99.96), (5, 95.1), (6, None), (7, 96.0), (8, 94.99), (9, 97.0)]
    rows = [{"id": b, "batch_id": b, "instance_id": "n", "peak_vram_usage": p, "kv_evictions_in_batch": b} for b, p in peaks]
    got = sorted(tuple(r)[1:] for r in fleet_trends.vram_incidents(history(spark, rows)).collect())
    assert got == [(1, 5, 3, 100.0, 8, False), (7, 7, 1, 96.0, 7, False), (9, 9, 1, 97.0, 9, True)]


def test_latency_ranks_are_values_that_occur(spark):
    rows = [{"instance_id": "n", "file_modified": HOUR, "ttft_ms": float(v)} for v in range(1, 11)] + [{"instance_id": "n", "file_modified": HOUR}]
    row = fleet_trends.latency_percentiles(landed(spark, rows)).first()
    assert tuple(row) == ("n", dt.date(2026, 11, 1), 11, 5.0, 10.0, 10.0, None, None, None)


def test_capacity_counts_nodes_once(spark):
    rows = [("a", 95.0, 3, None), ("a", 1.0, None, 2), ("b", 29.99, 1, 1), ("c", 30.0, 1, None), ("d", None, 1, None)]
    rows = [{"instance_id": i, "vram_usage_percent": v, "requests_completed": r, "request_queue_len": q, "file_modified": HOUR} for i, v, r, q in rows]
    row = fleet_trends.capacity_by_hour(landed(spark, rows)).first()
    assert tuple(row)[1:] == (4, 1, 1, 6, 0, 1.5)


def test_first_landed_keeps_the_earliest_copy(spark):
    later = HOUR + dt.timedelta(minutes=1)
    rows = [{"instance_id": "n", "ttft_ms": 1.0, "file_modified": t, "source_file": f} for t, f in ((later, "a"), (HOUR, "c"), (HOUR, "b"))]
    clean = first_landed(landed(spark, [*rows, {"instance_id": "n"}]))
    assert clean.where("copies = 3").first()["source_file"] == "b"
    assert clean.agg(F.sum("copies")).first()[0] == 4


def test_readers_see_a_whole_snapshot_during_a_publish(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    assert sinks.read_snapshot(spark, table) is None
    sinks.publish_snapshot(spark.range(3), table)
    os.makedirs(os.path.join(table, "v999999999999999-unfinished", "_temporary"))
    assert sinks.read_snapshot(spark, table).count() == 3


def test_upsert_does_not_rank_the_new_rows(spark, scratch_dir, monkeypatch):
    # Made-up rows for the test: the new batch 360 replaces the first stored one.
    landed_at = dt.datetime(1970, 1, 1, 0, 30, tzinfo=dt.timezone.utc)
    stored = [{"id": i, "batch_id": b, "instance_id": n, "avg_throughput": 10.0} for i, (b, n) in enumerate([(360, "a"), (361, "a"), (361, "b")])]
    history(spark, stored).coalesce(1).write.parquet(f"{scratch_dir}/performance_summary.parquet")
    new = landed(spark, [{"instance_id": "c", "file_modified": landed_at, "throughput_tokens_s": 20}])
    new.coalesce(1).write.parquet(f"{scratch_dir}/telemetry.parquet")
    written, append = [], sinks.append_table
    monkeypatch.setattr(sinks, "append_table", lambda df, path: (written.append(df), append(df, path)))
    merged = jobs.upsert_node_summary(spark, scratch_dir)
    assert "Window" not in written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert {r.instance_id: r.record_count for r in merged.collect()} == {"a": 1, "b": 1, "c": 1}


def test_upsert_replaces_batches_that_are_stored_already(spark, small_dir, scratch_dir):
    stored = jobs.append_history_idempotent(spark, small_dir)
    stored.coalesce(1).write.parquet(f"{scratch_dir}/performance_summary.parquet")
    jobs.telemetry(spark, small_dir).coalesce(1).write.parquet(f"{scratch_dir}/telemetry.parquet")
    once = jobs.full_history_summary(spark, small_dir)
    assert sorted(map(str, jobs.upsert_node_summary(spark, scratch_dir).collect())) == sorted(map(str, once.collect()))
