"""Declared schemas of the telemetry record, the stored tables and the file listing.

Telemetry is always read under the fixed record schema, never inferred: a mistyped
value then nulls only its own field, and a scan never has to list a prefix twice.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of one telemetry record, in the order nodes write them.
TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("instance_id", T.StringType()),
        T.StructField("gpu_model", T.StringType()),
        T.StructField("vram_total_gb", T.DoubleType()),
        T.StructField("vram_usage_percent", T.DoubleType()),
        T.StructField("kv_cache_hit_rate", T.DoubleType()),
        T.StructField("kv_cache_evictions", T.IntegerType()),
        T.StructField("request_queue_len", T.IntegerType()),
        T.StructField("active_requests", T.IntegerType()),
        T.StructField("requests_completed", T.IntegerType()),
        T.StructField("ttft_ms", T.DoubleType()),
        T.StructField("tpot_ms", T.DoubleType()),
        T.StructField("throughput_tokens_s", T.LongType()),
        T.StructField("pcie_bandwidth_gbps", T.DoubleType()),
        T.StructField("pcie_util_percent", T.DoubleType()),
        T.StructField("cpu_ram_used_gb", T.DoubleType()),
        T.StructField("gpu_compute_util", T.DoubleType()),
        T.StructField("cpu_gpu_pipeline_latency_ms", T.DoubleType()),
    ]
)
TELEMETRY_FIELDS = [f.name for f in TELEMETRY_SCHEMA.fields]

# A landed telemetry row: the record plus the file it came from and when that file landed.
LANDED_SCHEMA = T.StructType(
    TELEMETRY_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
    ]
)

# One uploaded file as a listing delivers it.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

# The rollup measures of one (batch, node, GPU model) group, in stored order.
ROLLUP_MEASURES = [
    "avg_throughput",
    "peak_vram_usage",
    "avg_vram_usage",
    "avg_pipeline_latency",
    "avg_ttft_ms",
    "avg_kv_hit_rate",
    "kv_evictions_in_batch",
    "avg_gpu_util",
    "requests_completed",
    "last_update_time",
]

# Stored history: one row per delivered (batch, node, GPU model) rollup.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("instance_id", T.StringType()),
        T.StructField("gpu_model", T.StringType()),
        T.StructField("avg_throughput", T.DoubleType()),
        T.StructField("peak_vram_usage", T.DoubleType()),
        T.StructField("avg_vram_usage", T.DoubleType()),
        T.StructField("avg_pipeline_latency", T.DoubleType()),
        T.StructField("avg_ttft_ms", T.DoubleType()),
        T.StructField("avg_kv_hit_rate", T.DoubleType()),
        T.StructField("kv_evictions_in_batch", T.LongType()),
        T.StructField("avg_gpu_util", T.DoubleType()),
        T.StructField("requests_completed", T.LongType()),
        T.StructField("last_update_time", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

# The per-node summary, without its refresh stamp.
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.StringType()),
        T.StructField("gpu_model", T.StringType()),
        T.StructField("total_tokens", T.LongType()),
        T.StructField("avg_throughput", T.DoubleType()),
        T.StructField("vram_exceed_count", T.LongType()),
        T.StructField("vram_high_duration_min", T.DoubleType()),
        T.StructField("peak_vram_usage", T.DoubleType()),
        T.StructField("avg_vram_usage", T.DoubleType()),
        T.StructField("kv_eviction_count", T.LongType()),
        T.StructField("total_kv_evictions", T.LongType()),
        T.StructField("avg_kv_hit_rate", T.DoubleType()),
        T.StructField("idle_duration_min", T.DoubleType()),
        T.StructField("avg_ttft_ms", T.DoubleType()),
        T.StructField("max_ttft_ms", T.DoubleType()),
        T.StructField("avg_pipeline_latency", T.DoubleType()),
        T.StructField("avg_gpu_util", T.DoubleType()),
        T.StructField("total_requests_completed", T.LongType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("health_score", T.DoubleType()),
        T.StructField("data_start", T.StringType()),
        T.StructField("data_end", T.StringType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]

# The stored summary table adds the time of the refresh that produced it.
STORED_SUMMARY_SCHEMA = T.StructType(
    SUMMARY_SCHEMA.fields + [T.StructField("computed_at", T.TimestampType())]
)

KNOWN_NODES_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
    ]
)

# Landed records that the history table cannot store, with the reason.
QUARANTINE_COLUMNS = [
    "source_file",
    "file_modified",
    "timestamp",
    "instance_id",
    "gpu_model",
    "reject_reason",
]
