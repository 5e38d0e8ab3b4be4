"""Fleet hygiene checks on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetscope.operators import fleet_checks
from helpers import history, landed, rows_by

UTC = dt.timezone.utc


def test_clock_skew(spark):
    # Landing and event times made up for the test.
    land = dt.datetime(2026, 11, 2, 0, 0, 10, tzinfo=UTC)
    df = landed(spark, [
        dict(instance_id="a", timestamp="2026-11-02T00:00:09.5", file_modified=land),
        dict(instance_id="a", timestamp="2026-11-01 23:50:10", file_modified=land),
        dict(instance_id="a", timestamp="bad", file_modified=land),
        dict(instance_id="fast", timestamp="2026-11-02T08:00:10", file_modified=land),
        dict(instance_id="z", timestamp="2026-11-02T00:00:10Z", file_modified=land),
    ])
    got = rows_by(fleet_checks.clock_skew_by_node(df), "instance_id")
    a = got["a"]
    assert (a["records"], a["timed_records"], a["late_records"], a["ahead_records"]) == (3, 2, 1, 0)
    assert (a["min_lag_s"], a["max_lag_s"], a["mean_lag_s"]) == (0.5, 600.0, 300.25)
    fast = got["fast"]
    assert (fast["ahead_records"], fast["min_lag_s"]) == (1, -28800.0)
    assert got["z"]["timed_records"] == 0 and got["z"]["mean_lag_s"] is None


def test_stale_nodes(spark):
    h = history(spark, [dict(id=1, instance_id="old", batch_id=100), dict(id=2, instance_id="new", batch_id=200),
                        dict(id=3, instance_id="", batch_id=200)])
    known = spark.createDataFrame([("old",), ("ghost",)], "instance_id string").withColumn(
        "first_seen", F.current_timestamp())
    got = rows_by(fleet_checks.stale_nodes(h, known), "instance_id")
    assert set(got) == {"old", "new", "ghost"}
    assert (got["old"]["batches_behind"], got["old"]["minutes_behind"], got["old"]["silent"]) == (100, 8.3, True)
    assert (got["new"]["silent"], got["new"]["known"]) == (False, False)
    assert (got["ghost"]["in_history"], got["ghost"]["silent"], got["ghost"]["known"]) == (False, True, True)


def test_gpu_model_changes(spark):
    h = history(spark, [
        dict(id=1, instance_id="n", gpu_model="H100", batch_id=1),
        dict(id=2, instance_id="n", gpu_model="A100", batch_id=2),
        dict(id=3, instance_id="n", gpu_model="A100", batch_id=3),
        dict(id=4, instance_id="m", gpu_model="A100", batch_id=1),
        dict(id=5, instance_id="k", gpu_model=None, batch_id=1),
        dict(id=6, instance_id="k", gpu_model="B", batch_id=2),
    ])
    got = {(r.instance_id, r.gpu_model): r for r in fleet_checks.gpu_model_changes(h).collect()}
    assert set(got) == {("n", "H100"), ("n", "A100"), ("k", None), ("k", "B")}
    assert got[("n", "A100")].is_latest and not got[("n", "A100")].is_reported
    assert got[("n", "H100")].is_reported and got[("n", "H100")].rows == 1
    assert got[("k", "B")].is_reported and not got[("k", None)].is_reported


def test_summary_change(spark):
    from fleetscope.operators import summary

    before = history(spark, [dict(id=1, instance_id="a", batch_id=1, peak_vram_usage=50.0),
                             dict(id=2, instance_id="gone", batch_id=1)])
    after = history(spark, [dict(id=1, instance_id="a", batch_id=1, peak_vram_usage=50.0),
                            dict(id=3, instance_id="a", batch_id=2, peak_vram_usage=99.0),
                            dict(id=4, instance_id="new", batch_id=2, peak_vram_usage=99.0)])
    got = rows_by(summary.summary_change(summary.node_summary(before), summary.node_summary(after)), "instance_id")
    assert (got["a"]["score_before"], got["a"]["score_after"], got["a"]["score_change"]) == (0.0, 30.0, 30.0)
    assert (got["a"]["tier_before"], got["a"]["tier_after"], got["a"]["tier_changed"]) == ("Normal", "Warning", True)
    assert got["new"]["records_before"] is None and got["new"]["tier_changed"]
    assert got["gone"]["score_after"] is None and got["gone"]["tier_after"] is None


def test_ingest_quality_by_day_matches_python(spark, medium_dir):
    import collections
    import json

    import pyarrow.parquet as pq

    from fleetscope.plans import jobs

    rows = pq.read_table(f"{medium_dir}/telemetry_files.parquet").to_pylist()
    want = collections.defaultdict(collections.Counter)
    seen = set()
    for r in sorted(rows, key=lambda r: (r["modified"], r["path"])):
        day = r["modified"].astimezone(dt.timezone.utc).date()
        body = r["body"]
        c = want[day]
        c["files"] += 1
        c["reuploaded_files"] += body in seen
        seen.add(body)
        try:
            doc = json.loads(body)
            shape = "array" if isinstance(doc, list) else "object"
            recs = doc if isinstance(doc, list) else [doc]
        except ValueError:
            lines = [x for x in body.splitlines() if x.strip()]
            if not lines:
                shape, recs = "empty", []
            else:
                try:
                    parsed = [json.loads(x) for x in lines]
                    shape, recs = "lines", parsed[:1]
                except ValueError:
                    shape, recs = "broken", [{}]
        c[shape + "_files"] += 1
        for rec in recs:
            c["records"] += 1
            iid = rec.get("instance_id")
            if not isinstance(iid, str) or iid == "":
                c["missing_id"] += 1
            elif len(iid) > 50 or len(rec.get("gpu_model") or "") > 50 or len(rec.get("timestamp") or "") > 50:
                c["too_long"] += 1
            else:
                c["accepted"] += 1
    got = {r.day: r for r in jobs.ingest_quality_by_day(spark, medium_dir).collect()}
    assert set(got) == set(want)
    for day, c in want.items():
        g = got[day]
        for k in ("files", "empty_files", "broken_files", "array_files", "lines_files", "records", "accepted",
                  "missing_id", "too_long", "reuploaded_files"):
            assert g[k] == c[k], (day, k)
