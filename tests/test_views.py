"""Read views and series on small hand-built histories, including the odd cases:
blank ids, case variants, repeated times, horizons and limits. All history rows
here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetscope.operators import dedup, series, summary, views
from helpers import history


def test_latest_per_node_respects_the_horizon(spark):
    rows = [dict(id=1, instance_id="old-node", batch_id=0)]
    rows += [dict(id=10 + i, instance_id=f"vLLM-Node-{i % 3}", batch_id=1 + i) for i in range(200)]
    h = history(spark, rows)
    latest = views.latest_per_node(h)
    ids = {r.instance_id for r in latest.collect()}
    assert "old-node" not in ids and len(ids) == 3
    listed = {r.instance_id for r in views.list_nodes(h).collect()}
    assert "old-node" in listed
    unbounded = {r.instance_id for r in views.latest_per_node(h, horizon=None).collect()}
    assert "old-node" in unbounded


def test_blank_ids_share_one_live_group_and_are_not_listed(spark):
    h = history(spark, [dict(id=1, instance_id="", batch_id=0), dict(id=2, instance_id="x", batch_id=0),
                        dict(id=3, instance_id="VLLM-node-01", batch_id=0)])
    latest = views.latest_per_node(h).collect()
    assert sorted(r.id for r in latest) == [1, 2, 3]
    nulls = history(spark, [dict(id=5, instance_id=None, batch_id=0), dict(id=6, instance_id="", batch_id=0)])
    assert [r.id for r in views.latest_per_node(nulls).collect()] == [6]
    assert [r.instance_id for r in views.list_nodes(h).orderBy("position").collect()] == ["VLLM-node-01", "x"]


def test_fleet_filter_ignores_case_only(spark):
    h = history(spark, [
        dict(id=1, instance_id="VLLM-node-01", batch_id=0, peak_vram_usage=91.0),
        dict(id=2, instance_id=" vLLM-Node-02", batch_id=0),
        dict(id=3, instance_id="vLLM‐Node-03", batch_id=0),
        dict(id=4, instance_id="canary-01", batch_id=0),
    ])
    ranked = views.health_ranking(summary.node_summary(h))
    assert [r.instance_id for r in ranked.collect()] == ["VLLM-node-01"]


def test_node_history_limits(spark):
    h = history(spark, [dict(id=i, instance_id="n", batch_id=i) for i in (5, 1, 9, 3)])
    for limit, expect in ((-1, [1, 3, 5, 9]), (0, [1, 3, 5, 9]), (2, [5, 9])):
        got = views.node_history(h, "n", limit).orderBy("position").collect()
        assert [r.id for r in got] == expect
        assert [r.position for r in got] == list(range(1, len(expect) + 1))
    assert views.node_history(h, "unknown", 0).count() == 0


def test_drop_repeated_points_only_consecutive(spark):
    times = ["A", "A", "B", "A", None, None, "C"]
    h = history(spark, [dict(id=i + 1, instance_id="n", batch_id=i, last_update_time=t) for i, t in enumerate(times)])
    kept = series.drop_repeated_points(h).orderBy("id").collect()
    assert [r.last_update_time for r in kept] == ["A", "B", "A", None, None, "C"]


def test_padded_series_three_points(spark):
    h = history(spark, [dict(id=i, instance_id="n", batch_id=i, avg_throughput=float(i),
                             last_update_time=f"2026-11-03T10:00:0{i}") for i in (1, 2, 3)])
    s = series.padded_series(h).orderBy("slot").collect()
    assert len(s) == 20 and all(r.points == 3 for r in s)
    assert [r.time for r in s[:17]] == [""] * 17 and all(r.throughput is None for r in s[:17])
    assert [(r.time, r.throughput) for r in s[17:]] == [("10:00:01", 1.0), ("10:00:02", 2.0), ("10:00:03", 3.0)]
    g = series.current_gauges(series.padded_series(h)).first()
    assert (g.throughput, g.points_shown, g.throughput_pct) == (3.0, 3, 0.12)


def test_last_n_per_node_matches_brute_force(spark):
    rows = [dict(id=i, instance_id=f"n{i % 4}" if i % 9 else "hot", batch_id=i) for i in range(1, 400)]
    h = history(spark, rows)
    got = {(r.instance_id, r.position, r.id) for r in series.last_n_per_node(h, 20).collect()}
    w = Window.partitionBy("instance_id").orderBy(F.desc("id"))
    ref = h.withColumn("rn", F.row_number().over(w)).where("rn <= 20").withColumn(
        "position", F.row_number().over(Window.partitionBy("instance_id").orderBy("id")))
    assert got == {(r.instance_id, r.position, r.id) for r in ref.collect()}


def test_two_models_in_a_batch_are_two_records(spark):
    h = history(spark, [dict(id=1, instance_id="n", gpu_model="A", batch_id=0),
                        dict(id=2, instance_id="n", gpu_model="B", batch_id=0)])
    s = summary.node_summary(h).first()
    assert (s.record_count, s.gpu_model) == (2, "B")


def test_null_ttft_node_has_no_penalty(spark):
    h = history(spark, [dict(id=1, instance_id="vLLM-Node-1", batch_id=0, peak_vram_usage=50.0),
                        dict(id=2, instance_id="vLLM-Node-2", batch_id=0, avg_ttft_ms=400.0)])
    s = {r.instance_id: r for r in summary.node_summary(h).collect()}
    assert s["vLLM-Node-1"].avg_ttft_ms is None and s["vLLM-Node-1"].health_score == 0.0
    assert s["vLLM-Node-2"].health_score == 20.0


def test_thresholds_are_strict(spark):
    h = history(spark, [
        dict(id=1, instance_id="n", batch_id=0, peak_vram_usage=90.0, avg_vram_usage=30.0),
        dict(id=2, instance_id="n", batch_id=1, peak_vram_usage=90.01, avg_vram_usage=29.99),
    ])
    s = summary.node_summary(h).first()
    assert (s.vram_exceed_count, s.idle_duration_min, s.vram_high_duration_min) == (1, 0.1, 0.1)


def test_repair_keeps_first_delivery_and_distinct_rows(spark):
    h = history(spark, [
        dict(id=1, instance_id="n", gpu_model="A", batch_id=7, avg_ttft_ms=None),
        dict(id=2, instance_id="n", gpu_model="B", batch_id=7, avg_ttft_ms=None),
        dict(id=9, instance_id="n", gpu_model="A", batch_id=7, avg_ttft_ms=None),
        dict(id=10, instance_id="n", gpu_model="B", batch_id=7, avg_ttft_ms=1.0),
    ])
    assert sorted(r.id for r in dedup.repair_replayed_batches(h).collect()) == [1, 2, 10]


def test_new_nodes_and_known_set(spark):
    h = history(spark, [dict(id=1, instance_id="a", batch_id=0), dict(id=2, instance_id="", batch_id=0),
                        dict(id=3, instance_id="B", batch_id=0)])
    known = spark.createDataFrame([("a",), ("b",)], "instance_id string").withColumn(
        "first_seen", F.current_timestamp())
    latest = views.latest_per_node(h)
    fresh = {r.instance_id: r.position for r in views.new_nodes(latest, known).collect()}
    assert fresh == {"B": 1, "Unknown": 2}
    grown = views.grow_known_nodes(known, views.new_nodes(latest, known)).collect()
    assert {(r.instance_id, r.is_new) for r in grown} == {("a", False), ("b", False), ("B", True),
                                                          ("Unknown", True)}


def test_newest_tail_keeps_the_top_ids(spark):
    # Ids spaced unevenly: a dense old range and a sparse recent one.
    ids = list(range(1, 3000)) + [10_000 + 997 * i for i in range(150)]
    h = history(spark, [dict(id=i, instance_id="n", batch_id=i) for i in ids])
    for n in (1, 50, 200, 5000):
        tail = views.newest_tail(h, n)
        want = set(sorted(ids)[-n:])
        got = {r.id for r in tail.collect()}
        assert want <= got
        top = {r.id for r in views.recent_rows(tail, n).collect()}
        assert top == want


def test_padded_series_long_repeat_runs_match_full_pass(spark):
    # One node repeats its time for 150 rows (beyond the fast look-back), others vary.
    rows = []
    for i in range(1, 400):
        node = "runs" if i % 2 else f"n{i % 5}"
        t = "2026-11-03T10:00:00" if node == "runs" and i > 90 else f"2026-11-03T10:{(i // 60) % 60:02d}:{i % 60:02d}"
        rows.append(dict(id=i, instance_id=node, batch_id=i, avg_throughput=float(i), last_update_time=t))
    h = history(spark, rows)
    got = sorted(series.padded_series(h).collect())
    full = sorted(series.pad_points(series.drop_repeated_points(h), 20).collect())
    assert got == full
    assert {r.points for r in got if r.instance_id == "runs"} == {20}


def test_new_nodes_without_a_horizon(spark):
    h = history(spark, [dict(id=i, instance_id=f"n{i}", batch_id=i) for i in range(1, 300)])
    known = spark.createDataFrame([(f"n{i}",) for i in range(1, 300, 2)], "instance_id string").withColumn(
        "first_seen", F.current_timestamp())
    latest = views.latest_per_node(h, horizon=None)
    fresh = {r.instance_id for r in views.new_nodes(latest, known, bounded=False).collect()}
    assert fresh == {f"n{i}" for i in range(2, 300, 2)}
