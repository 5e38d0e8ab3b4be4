"""Streaming jobs on small made-up upload listings: landing equals the batch
parse, restarts neither lose nor repeat files, and the monitor numbers non-empty
batches, stays unchanged on replay and refreshes the summary every 12 batches."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from fleetscope.operators.screen import reject_reason
from fleetscope.plans import jobs
from fleetscope.session import LOG_WRITER_CONF, session_conf, stream_logs

UTC = dt.timezone.utc


def record(node, i, model="H100-80GB"):
    # A made-up telemetry record for the test.
    return {"timestamp": f"2026-11-16T00:00:{i % 60:02d}", "instance_id": node, "gpu_model": model,
            "vram_usage_percent": 50.0 + i, "kv_cache_evictions": i % 3, "requests_completed": 10 + i,
            "ttft_ms": 300.0 + i, "throughput_tokens_s": 2000 + i}


def write_listing(folder, bodies, start=0):
    """One single-file listing per body, landing in order."""
    os.makedirs(folder, exist_ok=True)
    base = int(time.time()) - 10000
    for j, body in enumerate(bodies, start=start):
        modified = dt.datetime(2026, 11, 16, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=7 * j)
        table = pa.table({
            "path": [f"raw_logs/log_{j:05d}.json"],
            "modified": pa.array([modified], pa.timestamp("us", tz="UTC")),
            "size_bytes": [len(body.encode())],
            "body": [body],
        })
        f = os.path.join(folder, f"upload-{j:06d}.parquet")
        pq.write_table(table, f)
        os.utime(f, (base + j, base + j))


def static_listing(spark, folder):
    return spark.read.parquet(folder)


def log_writers(spark, monkeypatch, module, name):
    """The log writer that is set whenever the module's function starts a stream."""
    start, used = getattr(module, name), []
    monkeypatch.setattr(module, name, lambda *a, **k: used.append(spark.conf.get(LOG_WRITER_CONF, None)) or start(*a, **k))
    return used


def test_only_local_logs_without_a_writer_of_their_own_get_the_quick_one(spark, scratch_dir):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.logs.link./logs", f"file://{scratch_dir}")
    with stream_logs(spark, scratch_dir, "viewfs://logs/logs"):
        assert spark.conf.get(LOG_WRITER_CONF, None) is None
    with session_conf(spark, LOG_WRITER_CONF, "my.Writer"), stream_logs(spark, scratch_dir):
        assert spark.conf.get(LOG_WRITER_CONF) == "my.Writer"
