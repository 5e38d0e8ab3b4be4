"""Merged node ids, recovered records and comparisons with peers on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetscope.operators import repairs, rollup, screen
from fleetscope.plans import jobs
from tests.helpers import history, landed

AT = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def test_spellings_of_one_node(spark):
    stored = ["vLLM-1", "vLLM-1", "VLLM‑1", " vllm-1 ", "b", "B", "É", "é", "", "  ", "vLLM_1"]
    rows = history(spark, [{"id": k, "batch_id": 0, "instance_id": i} for k, i in enumerate(stored)])
    once = repairs.with_one_id_per_node(rows, repairs.spellings(rows))
    got = {r.id: (r.instance_id, r.stored_id) for r in once.collect()}
    want = ["vLLM-1"] * 4 + ["B", "B", "É", "é", "", "  ", "vLLM_1"]
    assert got == {k: (node, i) for k, (node, i) in enumerate(zip(want, stored, strict=True))}
    again = once.drop("stored_id")
    assert repairs.with_one_id_per_node(again, repairs.spellings(again)).where("instance_id != stored_id").count() == 0


def test_recovered_records_join_their_batch(spark):
    file = lambda name: f"raw_logs/log_{name}_17.json"
    later = AT + dt.timedelta(seconds=60)
    rows = [
        {"instance_id": "a", "source_file": file("a"), "requests_completed": 1},
        {"instance_id": None, "source_file": file("a"), "requests_completed": 2},
        {"instance_id": "", "source_file": file("x_y"), "requests_completed": 4},
        {"instance_id": "z" * 51, "source_file": file("z"), "gpu_model": "g", "requests_completed": 8},
        {"instance_id": None, "source_file": file("z" * 51)}, {"instance_id": None, "source_file": "other.json"}, {"instance_id": None, "source_file": None},
        {"instance_id": None, "source_file": file("m"), "gpu_model": "g" * 51}, {"instance_id": "m" * 50, "source_file": file("n"), "timestamp": "t" * 51},
        {"instance_id": None, "source_file": file("m"), "ttft_ms": 1e15},
        {"instance_id": "b", "source_file": file("b"), "file_modified": later},
    ]
    table = landed(spark, [{"file_modified": AT} | row for row in rows])
    got = {(r.instance_id, r.gpu_model): (r.requests_completed, r.recovered) for r in repairs.rebuilt_batches(table).collect()}
    assert got == {("a", None): (3, 1), ("x_y", None): (4, 1), ("z", "g"): (8, 1)}
    kept = screen.rejected_telemetry(repairs.unrecovered_telemetry(table)).collect()
    assert sorted(r.reject_reason for r in kept) == ["missing_id"] * 5 + ["too_long"]


def test_nodes_are_measured_against_others(spark):
    rows = [("a", 1, 10), ("a", 1, 30), ("b", 1, 40), ("c", 1, 60), ("a", 2, 5), ("d", 3, 7), ("e", 4, 0), ("f", 4, 9)]
    table = landed(spark, [{"instance_id": i, "gpu_model": "g", "active_requests": n, "throughput_tokens_s": t} for i, n, t in rows])
    got = {r.instance_id: tuple(r)[2:] for r in repairs.throughput_against_peers(table).collect()}
    assert got == {"a": (2, 20.0, 50.0, 0.4), "b": (1, 40.0, 100 / 3, pytest.approx(1.2)), "c": (1, 60.0, 80 / 3, pytest.approx(2.25)), "e": (1, 0.0, 9.0, 0.0), "f": (1, 9.0, 0.0, None)}


def test_jobs_on_whole_tables(spark, small_dir):
    stored = jobs.history(spark, small_dir)
    renamed = jobs.one_id_per_node(spark, small_dir)
    assert renamed.count() == stored.count() and renamed.select("instance_id").distinct().count() < stored.select("instance_id").distinct().count()
    table = jobs.telemetry(spark, small_dir)
    rebuilt = jobs.recover_quarantined_telemetry(spark, small_dir)
    assert rebuilt.agg({"recovered": "sum"}).first()[0] == repairs.recovered_telemetry(table).count() > 0
    whole = rollup.rollup_landed(screen.accepted_telemetry(table).unionByName(repairs.recovered_telemetry(table)))
    assert rebuilt.drop("recovered").exceptAll(whole).count() == 0
    assert jobs.underperforming_nodes(spark, small_dir).where("ratio < 0.9").count() > 0
