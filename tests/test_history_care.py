"""Archived history, VRAM alert forecasts, and incidents that dashboard polls showed."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetscope.operators import archive, forecast
from fleetscope.operators.alert_coverage import shown_alerts
from fleetscope.operators.summary import node_summary
from fleetscope.plans import jobs
from tests.helpers import history


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_archiving_changes_no_summary(spark, small_dir):
    rows = jobs.history(spark, small_dir)
    before = node_summary(rows).checkpoint()
    old, recent = archive.split_by_age(rows)
    assert not old.isEmpty() and not recent.isEmpty()
    days = archive.daily_totals(old).checkpoint()
    assert _same(archive.summary_with_archive(days, recent), before)
    older, newer = archive.split_by_age(recent, keep_days=2)
    again = archive.daily_totals(older.unionByName(old.limit(0)), earlier=days)
    assert _same(archive.summary_with_archive(again, newer), before)


def test_archive_of_an_empty_history(spark):
    old, recent = archive.split_by_age(history(spark, []))
    assert archive.summary_with_archive(archive.daily_totals(old), recent).isEmpty()


def test_forecast_learns_only_from_earlier_days(spark, medium_dir):
    past, newest = forecast.split_newest_day(forecast.with_alert(jobs.history(spark, medium_dir)))
    risks = forecast.with_risk(newest, past)
    other = forecast.with_risk(newest.withColumn("alert", ~F.col("alert")), past)
    assert _same(risks.select("id", "risk"), other.select("id", "risk"))
    got = forecast.forecast_error(jobs.forecast_vram_alerts(spark, medium_dir)).first()
    assert got.rows > 200 and got.error <= 0.75 * got.constant_error


def test_forecast_for_new_nodes_and_without_a_past(spark):
    day = archive.BATCHES_PER_DAY
    rows = [("a", "x", 0, 99.0), ("a", "x", 1, 95.0), ("b", "y", 2, 10.0), ("b", None, 3, None), ("c", "x", day, 1.0), ("d", None, day, 1.0), ("b", "y", day, 1.0)]
    table = forecast.with_alert(history(spark, [{"id": k, "instance_id": i, "gpu_model": g, "batch_id": b, "peak_vram_usage": p} for k, (i, g, b, p) in enumerate(rows)]))
    past, newest = forecast.split_newest_day(table)
    risk = {r.instance_id: r.risk for r in forecast.with_risk(newest, past).collect()}
    assert 0 < risk["b"] < risk["d"] == 2 / 3 < risk["c"] < 1
    assert forecast.with_risk(newest, past.limit(0)).isEmpty()
    assert forecast.next_day(table).count() == 4


def _shown(rows: list[dict], polls: list[dict], horizon: int) -> dict:
    """(node, batch) -> the polls that show it, from the rows stored by each poll."""
    shown = defaultdict(list)
    for poll in polls:
        stored = sorted((r for r in rows if r["batch_id"] <= poll["last_batch_id"]), key=lambda r: -r["id"])[:horizon]
        newest = {}
        for r in stored:
            newest.setdefault(r["instance_id"] or "vLLM-Node-Unknown", r)
        for r in newest.values():
            if r["peak_vram_usage"] is not None and r["peak_vram_usage"] >= 95:
                shown[r["instance_id"], r["batch_id"]].append(poll["polled_at"])
    return shown


def test_coverage_matches_every_poll(spark, medium_dir):
    rows, polls = (pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist() for name in ("performance_summary", "dashboard_polls"))
    tables = jobs.history(spark, medium_dir), spark.read.parquet(f"{medium_dir}/dashboard_polls.parquet")
    for horizon in (7, 200):
        want = {key: (len(at), min(at).timestamp()) for key, at in _shown(rows, polls, horizon).items()}
        got = shown_alerts(*tables, horizon=horizon).withColumn("at", F.unix_micros("first_shown") / 1e6).collect()
        assert {(r.instance_id, r.batch_id): (r.polls_shown, r["at"]) for r in got} == want
    covered = jobs.vram_alert_coverage(spark, medium_dir).collect()
    incidents = {(r.instance_id, r.first_batch_id, r.last_batch_id) for r in jobs.vram_incidents(spark, medium_dir).collect()}
    assert {tuple(r)[:3] for r in covered} == incidents and len(covered) == len(incidents)
    for r in covered:
        own = [v for (node, batch), v in want.items() if node == r.instance_id and r.first_batch_id <= batch <= r.last_batch_id]
        assert r.polls_shown == sum(n for n, _ in own)
        assert r.delay_s == (int(min(at for _, at in own) - r.first_batch_id * 5) if own else None)
