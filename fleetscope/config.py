"""Thresholds, weights and limits of the monitor.

Every rule that a dashboard or report applies is a parameter here, so a team can
tune it without touching the jobs. The defaults are the values the monitor has
always used.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    # A history row counts as VRAM overload when its batch peak is above this (percent).
    vram_overload_pct: float = 90.0
    # A history row counts as idle when its batch mean VRAM is below this (percent).
    idle_vram_pct: float = 30.0
    # History rows per minute: one micro-batch every 5 seconds.
    rows_per_minute: int = 12
    # Health score weights: overload rate, eviction rate, TTFT excess per 10 ms.
    overload_weight: int = 60
    eviction_weight: int = 30
    ttft_baseline_ms: int = 200
    ttft_ms_per_point: int = 10
    score_cap: int = 100
    # Live alert: latest unrounded batch peak at or above this (percent).
    vram_alert_pct: float = 95.0
    # Status badge on the peak rounded to 1 dp: CRITICAL at or above, HIGH at or above.
    status_critical_pct: float = 95.0
    status_high_pct: float = 80.0
    # Health tiers (score above): Critical, Warning; KV hit tiers (rate above): good, fair.
    tier_critical: float = 50.0
    tier_warning: float = 20.0
    kv_good: float = 0.8
    kv_fair: float = 0.6
    # Gauge bars: full scale for throughput (tokens/s) and TTFT (ms).
    gauge_full_throughput: float = 2500.0
    gauge_full_ttft: float = 600.0
    # Clock checks: a record is late when it lands more than this many seconds after
    # its event time, and comes from a clock ahead when it lands more than this many
    # seconds before it.
    late_after_s: int = 300
    ahead_after_s: int = 60
    # A node is silent when its newest history row is more than this many batches
    # (5 minutes of 5-second batches) behind the newest batch.
    silent_after_batches: int = 60


@dataclass(frozen=True)
class Limits:
    # Live view horizon: the newest rows of history it looks at.
    live_horizon: int = 200
    # Points per node the live chart shows, and that its preload fetches.
    chart_points: int = 20
    # Points per node the trend chart shows.
    trend_points: int = 60
    # Stream admission: files per micro-batch and the processing-time trigger.
    max_files_per_trigger: int = 100
    trigger_interval: str = "5 seconds"
    # Refresh the node summary after every this many non-empty micro-batches.
    summary_every: int = 12
    # Width of an arrival batch in seconds when batches are rebuilt from landing times.
    batch_seconds: int = 5
    # Longest text a history row may store (characters).
    max_text_len: int = 50


# Only nodes whose id starts with this (case ignored) belong to the fleet reports.
FLEET_PREFIX = "vLLM-Node-"
# Grouping key of the live view for a missing or empty node id.
UNKNOWN_NODE_KEY = "vLLM-Node-Unknown"
# Display label for a missing or empty node id.
UNKNOWN_NODE_LABEL = "Unknown"
# Placeholder text for a missing value in labels.
MISSING = "—"

# The metrics the summary table can be sorted by.
SORTABLE_METRICS = (
    "total_tokens",
    "avg_ttft_ms",
    "vram_exceed_count",
    "vram_high_duration_min",
    "kv_eviction_count",
    "avg_kv_hit_rate",
    "idle_duration_min",
    "avg_gpu_util",
    "health_score",
)

DEFAULT_THRESHOLDS = Thresholds()
DEFAULT_LIMITS = Limits()
