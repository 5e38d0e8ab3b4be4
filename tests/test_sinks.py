"""History store idempotency and snapshot tables."""

from __future__ import annotations

import os

from fleetscope.sources import sinks
from helpers import history


def _rows(spark, batch, nodes, value=1.0):
    return history(spark, [dict(id=(batch << 32) + i + 1, instance_id=n, batch_id=batch, avg_throughput=value)
                           for i, n in enumerate(nodes)])


def _table(spark, path):
    return sorted((r.batch_id, r.instance_id, r.avg_throughput) for r in sinks.read_history_store(spark, path).collect())


def test_history_append_and_replay(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    sinks.write_history(_rows(spark, 1, ["a", "b"]), path)
    sinks.write_history(_rows(spark, 2, ["a"]), path)
    once = _table(spark, path)
    assert once == [(1, "a", 1.0), (1, "b", 1.0), (2, "a", 1.0)]
    sinks.write_history(_rows(spark, 2, ["a"]), path)
    assert _table(spark, path) == once
    # A replayed batch with different content replaces that batch only.
    sinks.write_history(_rows(spark, 1, ["c"], 5.0), path)
    assert _table(spark, path) == [(1, "c", 5.0), (2, "a", 1.0)]


def test_history_blocks_are_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    sinks.write_history(_rows(spark, 5, ["a"]), path)
    sinks.write_history(_rows(spark, 5000, ["a"]), path)
    blocks = sorted(n for n in os.listdir(path) if n.startswith("batch_block="))
    assert blocks == ["batch_block=0", "batch_block=6"]
    assert sinks.read_history_store(spark, path).where("batch_id = 5000").count() == 1


def test_snapshot_replaced_whole(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summary")
    assert sinks.read_snapshot(spark, path) is None
    sinks.publish_snapshot(spark.range(3), path)
    sinks.publish_snapshot(spark.range(5), path)
    assert sinks.read_snapshot(spark, path).count() == 5


def test_range_reads_return_every_row_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    for b in (3, 700, 1500, 1501, 9000):
        sinks.write_history(_rows(spark, b, ["a", "b"]), path)
    whole = sorted(sinks.read_history_store(spark, path).collect())
    for ranges in (1, 3, 8, 40):
        assert sorted(sinks.read_history_store(spark, path, ranges).collect()) == whole


def test_json_export_round_trips(spark, medium_dir, scratch_dir):
    import json as pyjson

    from fleetscope.functions.export import to_json_rows
    from fleetscope.sources import tables

    hist = tables.read_history(spark, tables.table_path(medium_dir, "performance_summary"))
    rows = {r.id: r.asDict() for r in hist.collect()}
    out = to_json_rows(hist, key="id")
    sinks.write_json_lines(out, os.path.join(scratch_dir, "json"))
    lines = spark.read.text(os.path.join(scratch_dir, "json")).collect()
    assert len(lines) == len(rows)
    for line in lines:
        obj = pyjson.loads(line.value)
        assert set(obj) == set(rows[obj["id"]])
        assert obj == rows[obj["id"]]


def test_batch_range_read_prunes_blocks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "history")
    for b in (3, 700, 1500, 9000):
        sinks.write_history(_rows(spark, b, ["a"]), path)
    df = sinks.read_history_batches(spark, path, 700, 1500)
    assert [r.batch_id for r in df.collect()] == [1500]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_block" in plan


def test_refresh_job_on_empty_history(spark, scratch_dir):
    from fleetscope.plans import jobs
    from fleetscope.schema import HISTORY_SCHEMA, STORED_SUMMARY_SCHEMA

    data = os.path.join(scratch_dir, "data")
    spark.createDataFrame([], HISTORY_SCHEMA).write.parquet(os.path.join(data, "performance_summary.parquet"))
    out = jobs.refresh_node_summary(spark, data)
    assert out.count() == 0 and out.schema == STORED_SUMMARY_SCHEMA
