"""Jobs with no reference query of their own, checked against independent
computations: the file-based backfill and ranking against the telemetry queries
run over the parsed records, the refreshed snapshot against the summary query,
and the live chart series against a direct simulation of the dashboard."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from helpers import history

from fleetscope.operators import series
from fleetscope.plans import jobs, reference_sql
from fleetscope.sources import tables


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def test_refreshed_snapshot_matches_summary_query(spark, medium_dir):
    con = duckdb.connect()
    path = tables.table_path(medium_dir, "performance_summary")
    con.execute(f"CREATE VIEW performance_summary AS SELECT * FROM read_parquet('{path}')")
    sql = f"WITH {reference_sql._summary('performance_summary')} SELECT {reference_sql._SUMMARY_COLS} FROM summary"
    exp = _rows(con.execute(sql).fetchall())
    got = jobs.refresh_node_summary(spark, medium_dir)
    assert got.where("computed_at IS NULL").count() == 0
    assert _rows(got.drop("computed_at").collect()) == exp


def _time_label(s):
    import re

    if s is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?", s):
        return ""
    try:
        dt.datetime.strptime(s[:10] + " " + s[11:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return ""
    return s[11:19]


def test_live_chart_series_matches_dashboard_simulation(spark, small_dir):
    hist = [r.asDict() for r in jobs.history(spark, small_dir).collect()]
    polls = sorted(r[0] for r in tables.read_table(spark, small_dir, "dashboard_polls").select("last_batch_id").collect())
    # Preload at the first poll: each listed node's 20 newest rows, oldest first.
    charts = {}
    stored = [h for h in hist if h["batch_id"] <= polls[0]]
    for node in sorted({h["instance_id"] for h in stored if h["instance_id"]}):
        charts[node] = sorted((h for h in stored if h["instance_id"] == node), key=lambda h: h["id"])[-20:]
    # Every poll: the newest row of each node among the 200 newest rows stored by then.
    for last in polls:
        latest = {}
        for h in sorted((h for h in hist if h["batch_id"] <= last), key=lambda h: -h["id"])[:200]:
            latest.setdefault(h["instance_id"] or "Unknown", h)
        for label, h in latest.items():
            pts = charts.setdefault(label, [])
            if all(p["id"] != h["id"] for p in pts):
                pts.append(h)
    expected = set()
    for node, pts in charts.items():
        pts = sorted(pts, key=lambda p: p["id"])
        kept, prev = [], None
        for p in pts:
            t = p["last_update_time"]
            if kept and t is not None and prev is not None and t == prev:
                prev = t
                continue
            kept.append(p)
            prev = t
        kept = kept[-20:]
        k = len(kept)
        for slot in range(1, 21 - k):
            expected.add((node, slot, "", None, None, None, k))
        for i, p in enumerate(kept):
            expected.add((node, 21 - k + i, _time_label(p["last_update_time"]), p["avg_throughput"] or 0.0,
                          p["peak_vram_usage"] or 0.0, p["avg_ttft_ms"] or 0.0, k))
    got = {tuple(r) for r in jobs.live_chart_series(spark, small_dir).collect()}
    assert got == expected


def test_polls_see_only_the_newest_rows(spark):
    # (batch, node) of made-up history rows; three polls, each of which sees three rows.
    stored = [(1, "a"), (1, "b"), (2, ""), (3, "a"), (3, "b"), (3, "b"), (4, None), (4, "c"), (9, "a")]
    rows = history(spark, [{"id": k, "batch_id": b, "instance_id": n} for k, (b, n) in enumerate(stored)])
    polls = spark.createDataFrame([(1, 2), (2, 4), (3, 4)], "poll_id long, last_batch_id long")
    got = series.polled_rows(rows, polls, 3).select("id", "node").collect()
    assert sorted(map(tuple, got)) == [(0, "a"), (1, "b"), (2, "Unknown"), (5, "b"), (6, "Unknown"), (7, "c")]
    assert series.live_chart_series(rows, polls.limit(0)).count() == 0


def test_recent_landed_history_keeps_the_live_view(spark, medium_dir):
    from fleetscope.operators import views

    full = views.latest_per_node(jobs.new_history_rows(spark, medium_dir)).collect()
    recent = views.latest_per_node(jobs.recent_landed_history(spark, medium_dir)).collect()
    assert sorted(full) == sorted(recent)


def test_every_job_runs_on_empty_tables(spark, small_dir, scratch_dir):
    from pyspark.sql import functions as F

    data = os.path.join(scratch_dir, "empty")
    for t in ("telemetry", "telemetry_files", "performance_summary", "known_nodes", "summary_snapshots", "dashboard_polls"):
        spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")).limit(0).write.parquet(
            os.path.join(data, f"{t}.parquet"))
    from fleetscope.__main__ import job_names

    for name in job_names():
        df = getattr(jobs, name)(spark, data)
        counts = df.agg(F.count(F.lit(1))).first()[0]
        assert counts >= 0, name
