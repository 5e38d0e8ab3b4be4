"""DuckDB SQL that states what the jobs return, used to test the Spark jobs.

Each constant is one query over the monitor's tables registered as views under
their names (`telemetry`, `telemetry_files`, `performance_summary`,
`known_nodes`). It is written independently of the Spark code: means are rounded
half up with integer arithmetic on values scaled to whole 1e-8 units, decimals
are formatted from DECIMAL values, and positions come from plain window
functions. Jobs whose result depends on the run (snapshots stamped with the
refresh time, stream batch boundaries) or on JSON parsing rules have no query.
"""

from __future__ import annotations

_UNIT = 100000000  # values are scaled to whole 1e-8 units before summing


def _scaled(x: str) -> str:
    return f"CAST(round({x} * 1e8) AS HUGEINT)"


def _half(s: str, n: str, d: int) -> str:
    """Half-up mean of scaled sum `s` over count `n`, to `d` decimals, as DOUBLE."""
    m = 10**d
    return (
        f"(CASE WHEN {n} > 0 THEN CAST((2 * {s} * {m} + {n} * {_UNIT}) // (2 * {n} * {_UNIT}) AS DOUBLE) / {m} END)"
    )


def _round_dec(x: str, d: int) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(30,8)), {d}) AS DOUBLE)"


def _fixed(x: str, d: int) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(30,8)), {d}) AS DECIMAL(38,{d}))::VARCHAR"


# Landed telemetry the history table accepts, with its 5-second landing batch.
_ACCEPTED = """
accepted AS (
  SELECT *, (epoch_us(file_modified) // 1000000) // 5 AS batch_id
  FROM telemetry
  WHERE instance_id IS NOT NULL AND instance_id <> ''
    AND length(instance_id) <= 50
    AND coalesce(length(gpu_model), 0) <= 50
    AND coalesce(length("timestamp"), 0) <= 50
)"""

# Rollup of `accepted` per (batch, node, model) with arrival ids.
_ROLLUP = f"""
rollup_groups AS (
  SELECT batch_id, instance_id, gpu_model,
    sum({_scaled('throughput_tokens_s')}) AS s_tp, count(throughput_tokens_s) AS n_tp,
    max(vram_usage_percent) AS mx_vram,
    sum({_scaled('vram_usage_percent')}) AS s_vram, count(vram_usage_percent) AS n_vram,
    sum({_scaled('cpu_gpu_pipeline_latency_ms')}) AS s_lat, count(cpu_gpu_pipeline_latency_ms) AS n_lat,
    sum({_scaled('ttft_ms')}) AS s_ttft, count(ttft_ms) AS n_ttft,
    sum({_scaled('kv_cache_hit_rate')}) AS s_kv, count(kv_cache_hit_rate) AS n_kv,
    CAST(sum(kv_cache_evictions) AS BIGINT) AS kv_evictions_in_batch,
    sum({_scaled('gpu_compute_util')}) AS s_util, count(gpu_compute_util) AS n_util,
    CAST(sum(requests_completed) AS BIGINT) AS requests_completed,
    max("timestamp") AS last_update_time
  FROM accepted
  GROUP BY batch_id, instance_id, gpu_model
),
new_rows AS (
  SELECT
    CAST(batch_id * 4294967296 + row_number() OVER (PARTITION BY batch_id
         ORDER BY instance_id ASC NULLS FIRST, gpu_model ASC NULLS FIRST) AS BIGINT) AS id,
    instance_id, gpu_model,
    {_half('s_tp', 'n_tp', 2)} AS avg_throughput,
    {_round_dec('mx_vram', 2)} AS peak_vram_usage,
    {_half('s_vram', 'n_vram', 2)} AS avg_vram_usage,
    {_half('s_lat', 'n_lat', 2)} AS avg_pipeline_latency,
    {_half('s_ttft', 'n_ttft', 2)} AS avg_ttft_ms,
    {_half('s_kv', 'n_kv', 3)} AS avg_kv_hit_rate,
    kv_evictions_in_batch,
    {_half('s_util', 'n_util', 2)} AS avg_gpu_util,
    requests_completed, last_update_time, CAST(batch_id AS BIGINT) AS batch_id
  FROM rollup_groups
)"""

_HISTORY_COLS = (
    "id, instance_id, gpu_model, avg_throughput, peak_vram_usage, avg_vram_usage, avg_pipeline_latency, "
    "avg_ttft_ms, avg_kv_hit_rate, kv_evictions_in_batch, avg_gpu_util, requests_completed, "
    "last_update_time, batch_id"
)

_SUMMARY_COLS = (
    "instance_id, gpu_model, total_tokens, avg_throughput, vram_exceed_count, vram_high_duration_min, "
    "peak_vram_usage, avg_vram_usage, kv_eviction_count, total_kv_evictions, avg_kv_hit_rate, "
    "idle_duration_min, avg_ttft_ms, max_ttft_ms, avg_pipeline_latency, avg_gpu_util, "
    "total_requests_completed, record_count, health_score, data_start, data_end"
)


def _summary(src: str, name: str = "summary") -> str:
    """CTEs ending in `name`: the node summary over relation `src`."""
    return f"""
{name}_s1 AS (
  SELECT instance_id, max(gpu_model) AS gpu_model,
    sum({_scaled('avg_throughput')}) AS s_tp, count(avg_throughput) AS n_tp,
    count(*) FILTER (WHERE peak_vram_usage > 90) AS over_rows,
    max(peak_vram_usage) AS peak,
    sum({_scaled('avg_vram_usage')}) AS s_vram, count(avg_vram_usage) AS n_vram,
    count(*) FILTER (WHERE kv_evictions_in_batch > 0) AS ev_rows,
    CAST(sum(kv_evictions_in_batch) AS BIGINT) AS ev_sum,
    sum({_scaled('avg_kv_hit_rate')}) AS s_kv, count(avg_kv_hit_rate) AS n_kv,
    count(*) FILTER (WHERE avg_vram_usage < 30) AS idle_rows,
    sum({_scaled('avg_ttft_ms')}) AS s_ttft, count(avg_ttft_ms) AS n_ttft,
    max(avg_ttft_ms) AS ttft_max,
    sum({_scaled('avg_pipeline_latency')}) AS s_lat, count(avg_pipeline_latency) AS n_lat,
    sum({_scaled('avg_gpu_util')}) AS s_util, count(avg_gpu_util) AS n_util,
    CAST(sum(requests_completed) AS BIGINT) AS req,
    count(*) AS n_rows,
    min(last_update_time) AS data_start, max(last_update_time) AS data_end
  FROM {src}
  GROUP BY instance_id
),
{name}_s2 AS (
  SELECT *,
    CASE WHEN n_ttft > 0 THEN (2 * s_ttft * 100 + n_ttft * {_UNIT}) // (2 * n_ttft * {_UNIT}) END AS ttft_c
  FROM {name}_s1
),
{name}_s3 AS (
  SELECT *,
    CAST((60 * over_rows + 30 * ev_rows) AS HUGEINT) * 1000
      + CAST(n_rows AS HUGEINT) * coalesce(greatest(0, ttft_c - 20000), 0) AS score_num,
    CAST(n_rows AS HUGEINT) * 1000 AS score_den
  FROM {name}_s2
),
{name} AS (
  SELECT instance_id, gpu_model,
    CAST(CASE WHEN n_tp > 0 THEN (2 * s_tp + {_UNIT}) // (2 * {_UNIT}) END AS BIGINT) AS total_tokens,
    {_half('s_tp', 'n_tp', 2)} AS avg_throughput,
    CAST(over_rows AS BIGINT) AS vram_exceed_count,
    CAST((2 * over_rows * 10 + 12) // 24 AS DOUBLE) / 10 AS vram_high_duration_min,
    peak AS peak_vram_usage,
    {_half('s_vram', 'n_vram', 2)} AS avg_vram_usage,
    CAST(ev_rows AS BIGINT) AS kv_eviction_count,
    ev_sum AS total_kv_evictions,
    {_half('s_kv', 'n_kv', 3)} AS avg_kv_hit_rate,
    CAST((2 * idle_rows * 10 + 12) // 24 AS DOUBLE) / 10 AS idle_duration_min,
    CAST(ttft_c AS DOUBLE) / 100 AS avg_ttft_ms,
    ttft_max AS max_ttft_ms,
    {_half('s_lat', 'n_lat', 2)} AS avg_pipeline_latency,
    {_half('s_util', 'n_util', 2)} AS avg_gpu_util,
    req AS total_requests_completed,
    CAST(n_rows AS BIGINT) AS record_count,
    CASE WHEN score_num >= 100 * score_den THEN 100.0
         ELSE CAST((20 * score_num + score_den) // (2 * score_den) AS DOUBLE) / 10 END AS health_score,
    data_start, data_end
  FROM {name}_s3
)"""


def _ranking(src: str) -> str:
    """CTE `ranked`: fleet nodes of summary `src`, worst first, with position."""
    return f"""
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY health_score DESC, instance_id ASC) AS INTEGER) AS position, *
  FROM {src}
  WHERE lower(substr(instance_id, 1, 10)) = 'vllm-node-'
)"""


_LATEST = """
recent AS (
  SELECT * FROM history_rows ORDER BY id DESC LIMIT 200
),
latest AS (
  SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position, *
  FROM (
    SELECT *, row_number() OVER (PARTITION BY coalesce(nullif(instance_id, ''), 'vLLM-Node-Unknown')
                                 ORDER BY id DESC) AS rn_node
    FROM recent
  ) WHERE rn_node = 1
)"""

_HIST = "history_rows AS (SELECT * FROM performance_summary)"

_LIVE_COLS = (
    "instance_id, gpu_model, avg_throughput, peak_vram_usage, avg_vram_usage, avg_pipeline_latency, "
    "avg_ttft_ms, avg_kv_hit_rate, kv_evictions_in_batch, avg_gpu_util, requests_completed, last_update_time"
)

_TIME_LABEL = """CASE WHEN regexp_full_match(last_update_time,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
  AND try_strptime(substr(last_update_time, 1, 10) || ' ' || substr(last_update_time, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
  THEN substr(last_update_time, 12, 8) ELSE '' END"""


def _compact(x: str) -> str:
    v = f"CAST({x} AS DECIMAL(38,8))"
    return f"""CASE WHEN {v} >= 1000000000 THEN CAST(round({v} / 1000000000, 1) AS DECIMAL(38,1))::VARCHAR || 'B'
  WHEN {v} >= 1000000 THEN CAST(round({v} / 1000000, 1) AS DECIMAL(38,1))::VARCHAR || 'M'
  WHEN {v} >= 1000 THEN CAST(round({v} / 1000, 1) AS DECIMAL(38,1))::VARCHAR || 'K'
  ELSE CAST(round({v}, 0) AS DECIMAL(38,0))::VARCHAR END"""


def _totals(src: str) -> str:
    return f"""
SELECT CAST(count(*) AS BIGINT) AS node_count,
  CAST(coalesce(sum(total_tokens), 0) AS BIGINT) AS total_tokens,
  {_compact('coalesce(sum(total_tokens), 0)')} AS total_tokens_label,
  CAST(coalesce(sum(vram_exceed_count), 0) AS BIGINT) AS vram_alert_batches,
  CAST(coalesce(sum(kv_eviction_count), 0) AS BIGINT) AS kv_eviction_batches,
  {_half('sum(' + _scaled('coalesce(avg_ttft_ms, 0)') + ')', 'count(*)', 0)} AS avg_ttft_ms
FROM {src}"""


def _newest(src: str, n: int) -> str:
    return f"""
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY id DESC) AS rn,
           count(*) OVER (PARTITION BY instance_id) AS cnt
    FROM {src}
  ) WHERE rn <= {n}
),
newest_pos AS (
  SELECT *, CAST(least(cnt, {n}) - rn + 1 AS INTEGER) AS position, CAST(least(cnt, {n}) AS INTEGER) AS kept
  FROM newest
)"""


_LISTED = "listed AS (SELECT * FROM performance_summary WHERE instance_id IS NOT NULL AND instance_id <> '')"

_DEDUP = """
kept_points AS (
  SELECT * FROM (
    SELECT *, lag(last_update_time) OVER (PARTITION BY instance_id ORDER BY id) AS prev_time
    FROM listed
  ) WHERE NOT (last_update_time IS NOT NULL AND prev_time IS NOT NULL AND last_update_time = prev_time)
)"""

BACKFILL_ROLLUP_HISTORY_SQL = f"WITH {_ACCEPTED},{_ROLLUP}\nSELECT {_HISTORY_COLS} FROM new_rows"

FLEET_HEALTH_FROM_TELEMETRY_SQL = (
    f"WITH {_ACCEPTED},{_ROLLUP},{_summary('new_rows')},{_ranking('summary')}\n"
    f"SELECT position, {_SUMMARY_COLS} FROM ranked"
)

FLEET_TOTALS_FROM_TELEMETRY_SQL = (
    f"WITH {_ACCEPTED},{_ROLLUP},{_summary('new_rows')},{_ranking('summary')}\n{_totals('ranked')}"
)

HEALTH_RANKING_SQL = (
    f"WITH {_summary('performance_summary')},{_ranking('summary')}\nSELECT position, {_SUMMARY_COLS} FROM ranked"
)

CLUSTER_TOTALS_SQL = f"WITH {_summary('performance_summary')},{_ranking('summary')}\n{_totals('ranked')}"

_APPENDED = """
appended AS (
  SELECT * FROM performance_summary WHERE batch_id NOT IN (SELECT batch_id FROM new_rows)
  UNION ALL
  SELECT * FROM new_rows
)"""

FULL_HISTORY_SUMMARY_SQL = (
    f"WITH {_ACCEPTED},{_ROLLUP},{_APPENDED},{_summary('appended')}\nSELECT {_SUMMARY_COLS} FROM summary"
)

UPSERT_NODE_SUMMARY_SQL = FULL_HISTORY_SUMMARY_SQL

APPEND_HISTORY_IDEMPOTENT_SQL = f"WITH {_ACCEPTED},{_ROLLUP},{_APPENDED}\nSELECT {_HISTORY_COLS} FROM appended"

QUARANTINE_TELEMETRY_SQL = """
SELECT source_file, file_modified, "timestamp", instance_id, gpu_model,
  CASE WHEN instance_id IS NULL OR instance_id = '' THEN 'missing_id' ELSE 'too_long' END AS reject_reason
FROM telemetry
WHERE instance_id IS NULL OR instance_id = ''
   OR length(instance_id) > 50 OR coalesce(length(gpu_model), 0) > 50 OR coalesce(length("timestamp"), 0) > 50
"""

READ_HISTORY_SQL = f"SELECT {_HISTORY_COLS} FROM performance_summary"

RECENT_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position, {_HISTORY_COLS}
FROM (SELECT * FROM performance_summary ORDER BY id DESC LIMIT 200)
"""

LATEST_PER_NODE_SQL = f"WITH {_HIST},{_LATEST}\nSELECT position, {_LIVE_COLS} FROM latest"

LIVE_ALERTS_FROM_TELEMETRY_SQL = f"""WITH {_ACCEPTED},{_ROLLUP},
history_rows AS (SELECT * FROM new_rows),{_LATEST.lstrip()}
SELECT position, instance_id, {_round_dec('peak_vram_usage', 1)} AS peak_vram,
  CAST(coalesce(kv_evictions_in_batch, 0) AS BIGINT) AS kv_evictions
FROM latest WHERE peak_vram_usage >= 95"""

VRAM_ALERTS_SQL = f"""WITH {_HIST},{_LATEST}
SELECT position, instance_id, {_round_dec('peak_vram_usage', 1)} AS peak_vram,
  CAST(coalesce(kv_evictions_in_batch, 0) AS BIGINT) AS kv_evictions
FROM latest WHERE peak_vram_usage >= 95"""

NODE_HISTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, instance_id, gpu_model,
  avg_throughput, peak_vram_usage, avg_vram_usage, avg_pipeline_latency, avg_ttft_ms, avg_kv_hit_rate,
  kv_evictions_in_batch, avg_gpu_util, last_update_time
FROM performance_summary WHERE instance_id = 'vLLM-Node-000000'
"""

LIST_NODES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY instance_id) AS INTEGER) AS position, instance_id
FROM (SELECT DISTINCT instance_id FROM performance_summary WHERE instance_id IS NOT NULL AND instance_id <> '')
"""

_OVERVIEW = f"""
overview AS (
  SELECT position,
    coalesce(nullif(instance_id, ''), 'Unknown') AS node,
    coalesce(nullif(gpu_model, ''), '—') AS gpu,
    coalesce({_fixed('avg_throughput', 0)}, '—') AS throughput,
    coalesce({_fixed('peak_vram_usage', 1)} || '%', '—') AS peak_vram,
    coalesce({_fixed('avg_kv_hit_rate * 100', 1)} || '%', '—') AS kv_hit,
    coalesce({_fixed('avg_ttft_ms', 0)}, '—') AS ttft,
    CASE WHEN round(CAST(peak_vram_usage AS DECIMAL(30,8)), 1) >= 95 THEN 'CRITICAL'
         WHEN round(CAST(peak_vram_usage AS DECIMAL(30,8)), 1) >= 80 THEN 'HIGH'
         ELSE 'Normal' END AS status,
    peak_vram_usage
  FROM latest
)"""

CLUSTER_OVERVIEW_SQL = (
    f"WITH {_HIST},{_LATEST},{_OVERVIEW}\n"
    "SELECT position, node, gpu, throughput, peak_vram, kv_hit, ttft, status FROM overview"
)

LIVE_POLL_CYCLE_SQL = f"""WITH {_HIST},{_LATEST},{_OVERVIEW}
SELECT position, node, status,
  NOT EXISTS (SELECT 1 FROM known_nodes k WHERE k.instance_id = overview.node) AS is_new,
  coalesce(peak_vram_usage >= 95, false) AS alert
FROM overview"""

NEW_NODES_SQL = f"""WITH {_HIST},{_LATEST}
SELECT CAST(min(position) AS INTEGER) AS position, label AS instance_id
FROM (SELECT position, coalesce(nullif(instance_id, ''), 'Unknown') AS label FROM latest)
WHERE label NOT IN (SELECT instance_id FROM known_nodes)
GROUP BY label"""

SORT_SUMMARY_SQL = f"""WITH {_summary('performance_summary')},{_ranking('summary')}
SELECT CAST(row_number() OVER (ORDER BY sort_value ASC, health_score DESC, instance_id ASC) AS INTEGER) AS position,
  instance_id, sort_value, health_score
FROM (SELECT instance_id, health_score, CAST(coalesce(avg_kv_hit_rate, 0) AS DOUBLE) AS sort_value FROM ranked)"""

SUMMARY_REPORT_SQL = f"""WITH {_summary('performance_summary')},{_ranking('summary')}
SELECT position, instance_id,
  coalesce(nullif(gpu_model, ''), '—') AS gpu,
  {_compact('coalesce(total_tokens, 0)')} AS tokens,
  {_fixed('coalesce(avg_ttft_ms, 0)', 0)} AS ttft,
  CAST(coalesce(vram_exceed_count, 0) AS BIGINT) AS vram_events,
  {_fixed('coalesce(vram_high_duration_min, 0)', 1)} || ' min' AS vram_minutes,
  CAST(coalesce(kv_eviction_count, 0) AS BIGINT) AS eviction_batches,
  coalesce({_fixed('avg_kv_hit_rate * 100', 1)} || '%', '—') AS kv_hit,
  CASE WHEN avg_kv_hit_rate > 0.8 THEN 'good' WHEN avg_kv_hit_rate > 0.6 THEN 'fair' ELSE 'poor' END AS kv_tier,
  {_fixed('coalesce(idle_duration_min, 0)', 1)} || ' min' AS idle_minutes,
  {_fixed('coalesce(avg_gpu_util, 0)', 1)} || '%' AS gpu_util,
  {_fixed('coalesce(health_score, 0)', 1)} AS score,
  CASE WHEN coalesce(health_score, 0) > 50 THEN 'Critical' WHEN coalesce(health_score, 0) > 20 THEN 'Warning'
       ELSE 'Normal' END AS tier
FROM ranked"""

NODE_TREND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position,
  {_TIME_LABEL} AS time,
  coalesce(peak_vram_usage, 0) AS peak_vram, coalesce(avg_throughput, 0) AS throughput,
  coalesce(avg_ttft_ms, 0) AS ttft
FROM (SELECT * FROM performance_summary WHERE instance_id = 'vLLM-Node-000000' ORDER BY id DESC LIMIT 60)"""

NODE_TREND_ALL_NODES_SQL = f"""WITH {_LISTED},{_newest('listed', 60)}
SELECT instance_id, position, {_TIME_LABEL} AS time,
  coalesce(peak_vram_usage, 0) AS peak_vram, coalesce(avg_throughput, 0) AS throughput,
  coalesce(avg_ttft_ms, 0) AS ttft
FROM newest_pos"""

LAST_N_PER_NODE_SQL = f"""WITH {_LISTED},{_newest('listed', 20)}
SELECT instance_id, position, id, last_update_time, avg_throughput, peak_vram_usage, avg_ttft_ms,
  avg_pipeline_latency
FROM newest_pos"""

DROP_REPEATED_POINTS_SQL = f"""WITH {_LISTED},{_DEDUP}
SELECT id, instance_id, last_update_time, avg_throughput, peak_vram_usage, avg_ttft_ms, avg_pipeline_latency
FROM kept_points"""

_PADDED = f"""WITH {_LISTED},{_DEDUP},{_newest('kept_points', 20)},
points AS (
  SELECT instance_id, CAST(20 - kept + position AS INTEGER) AS slot, {_TIME_LABEL} AS time,
    coalesce(avg_throughput, 0) AS throughput, coalesce(peak_vram_usage, 0) AS peak_vram,
    coalesce(avg_ttft_ms, 0) AS ttft, kept AS points
  FROM newest_pos
),
pads AS (
  SELECT p.instance_id, CAST(s.slot AS INTEGER) AS slot, '' AS time, CAST(NULL AS DOUBLE) AS throughput,
    CAST(NULL AS DOUBLE) AS peak_vram, CAST(NULL AS DOUBLE) AS ttft, p.points
  FROM (SELECT DISTINCT instance_id, points FROM points) p,
       LATERAL (SELECT unnest(range(1, 21 - p.points)) AS slot) s
),
series AS (SELECT * FROM points UNION ALL SELECT * FROM pads)"""

PADDED_SERIES_SQL = _PADDED + "\nSELECT instance_id, slot, time, throughput, peak_vram, ttft, points FROM series"

CURRENT_GAUGES_SQL = (
    _PADDED
    + f"""
SELECT instance_id,
  {_round_dec('throughput', 0)} AS throughput,
  {_round_dec('peak_vram', 1)} AS vram,
  {_round_dec('ttft', 0)} AS ttft,
  least(100.0, 100.0 * {_round_dec('throughput', 0)} / 2500) AS throughput_pct,
  {_round_dec('peak_vram', 1)} AS vram_pct,
  least(100.0, 100.0 * {_round_dec('ttft', 0)} / 600) AS ttft_pct,
  points AS points_shown
FROM series WHERE slot = 20"""
)

BATCH_ROW_COUNTS_SQL = """
SELECT batch_id, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT instance_id) AS BIGINT) AS node_count
FROM performance_summary GROUP BY batch_id
"""

REPAIR_REPLAYED_BATCHES_SQL = f"""
SELECT min(id) AS id, instance_id, gpu_model, avg_throughput, peak_vram_usage, avg_vram_usage,
  avg_pipeline_latency, avg_ttft_ms, avg_kv_hit_rate, kv_evictions_in_batch, avg_gpu_util,
  requests_completed, last_update_time, batch_id
FROM performance_summary
GROUP BY ALL"""


CLOCK_SKEW_BY_NODE_SQL = f"""WITH {_ACCEPTED},
lags AS (
  SELECT instance_id,
    CASE WHEN regexp_full_match("timestamp",
           '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?')
         AND try_strptime(substr("timestamp", 1, 10) || ' ' || substr("timestamp", 12, 8), '%Y-%m-%d %H:%M:%S')
             IS NOT NULL
    THEN epoch_us(file_modified)
         - epoch_us(CAST(substr("timestamp", 1, 10) || ' ' || substr("timestamp", 12) AS TIMESTAMP)) END AS lag_us
  FROM accepted
),
agg AS (
  SELECT instance_id, count(*) AS records, count(lag_us) AS timed_records,
    count(*) FILTER (WHERE lag_us > 300000000) AS late_records,
    count(*) FILTER (WHERE lag_us < -60000000) AS ahead_records,
    min(lag_us) AS mn, max(lag_us) AS mx, sum(CAST(lag_us AS HUGEINT)) AS s, count(lag_us) AS n
  FROM lags GROUP BY instance_id
)
SELECT instance_id, records, timed_records, late_records, ahead_records,
  mn / 1e6 AS min_lag_s, mx / 1e6 AS max_lag_s,
  CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) * 1000 + n * 1000000) // (2 * n * 1000000)) AS DOUBLE) / 1000
  END AS mean_lag_s
FROM agg"""

STALE_NODES_SQL = """
WITH newest AS (SELECT max(batch_id) AS nb FROM performance_summary),
last AS (
  SELECT instance_id, max(batch_id) AS last_batch_id FROM performance_summary
  WHERE instance_id IS NOT NULL AND instance_id <> '' GROUP BY instance_id
),
j AS (
  SELECT coalesce(l.instance_id, k.instance_id) AS instance_id, k.instance_id IS NOT NULL AS known, l.last_batch_id
  FROM last l FULL OUTER JOIN known_nodes k ON l.instance_id = k.instance_id
)
SELECT instance_id, known, last_batch_id IS NOT NULL AS in_history, last_batch_id,
  CAST(nb - last_batch_id AS BIGINT) AS batches_behind,
  CAST((2 * (nb - last_batch_id) * 10 + 12) // 24 AS DOUBLE) / 10 AS minutes_behind,
  coalesce(nb - last_batch_id > 60, true) AS silent
FROM j, newest"""

GPU_MODEL_CHANGES_SQL = """
WITH pm AS (
  SELECT instance_id, gpu_model, min(id) AS first_id, max(id) AS last_id, count(*) AS "rows"
  FROM performance_summary WHERE instance_id IS NOT NULL AND instance_id <> ''
  GROUP BY instance_id, gpu_model
),
m AS (
  SELECT *, count(*) OVER (PARTITION BY instance_id) AS models,
    max(last_id) OVER (PARTITION BY instance_id) AS newest,
    max(gpu_model) OVER (PARTITION BY instance_id) AS reported
  FROM pm
)
SELECT instance_id, gpu_model, first_id, last_id, "rows", last_id = newest AS is_latest,
  coalesce(gpu_model = reported, false) AS is_reported
FROM m WHERE models > 1"""


SUMMARY_CHANGE_SQL = f"""WITH {_ACCEPTED},{_ROLLUP},{_APPENDED},{_summary('appended', 'after_sum')},
{_summary('performance_summary', 'before_sum').lstrip()},
j AS (
  SELECT coalesce(a.instance_id, b.instance_id) AS instance_id, b.record_count AS records_before,
    a.record_count AS records_after, b.health_score AS score_before, a.health_score AS score_after
  FROM after_sum a FULL OUTER JOIN before_sum b ON a.instance_id = b.instance_id
),
t AS (
  SELECT *,
    CASE WHEN score_before IS NULL THEN NULL WHEN score_before > 50 THEN 'Critical'
         WHEN score_before > 20 THEN 'Warning' ELSE 'Normal' END AS tier_before,
    CASE WHEN score_after IS NULL THEN NULL WHEN score_after > 50 THEN 'Critical'
         WHEN score_after > 20 THEN 'Warning' ELSE 'Normal' END AS tier_after
  FROM j
)
SELECT instance_id, records_before, records_after, score_before, score_after,
  CAST(round(CAST(score_after AS DECIMAL(30,8)) - CAST(score_before AS DECIMAL(30,8)), 1) AS DOUBLE) AS score_change,
  tier_before, tier_after, tier_before IS DISTINCT FROM tier_after AS tier_changed
FROM t"""

_DAY_TOTALS = ",\n  ".join(
    f"CAST(sum(CAST({column} AS DECIMAL(30,8))) AS DOUBLE) AS {name}_sum, count({column}) AS {name}_count"
    for name, column in [
        ("throughput", "avg_throughput"), ("vram", "avg_vram_usage"), ("latency", "avg_pipeline_latency"),
        ("ttft", "avg_ttft_ms"), ("kv_hit", "avg_kv_hit_rate"), ("gpu_util", "avg_gpu_util"),
    ]
)
ARCHIVE_OLD_HISTORY_SQL = f"""
WITH days AS (SELECT *, DATE '1970-01-01' + CAST(batch_id // 17280 AS INTEGER) AS day FROM performance_summary)
SELECT instance_id, day, count(*) AS records, max(gpu_model) AS gpu_model,
  {_DAY_TOTALS},
  max(peak_vram_usage) AS peak_vram, max(avg_ttft_ms) AS max_ttft,
  count(*) FILTER (peak_vram_usage > 90) AS vram_exceed_count,
  count(*) FILTER (kv_evictions_in_batch > 0) AS kv_eviction_count,
  count(*) FILTER (avg_vram_usage < 30) AS idle_count,
  CAST(sum(kv_evictions_in_batch) AS BIGINT) AS kv_evictions, CAST(sum(requests_completed) AS BIGINT) AS requests_completed,
  min(last_update_time) AS data_start, max(last_update_time) AS data_end
FROM days WHERE day <= (SELECT max(day) FROM days) - 7
GROUP BY instance_id, day"""


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL, for every job that has a reference query."""
    return {
        "backfill_rollup_history": BACKFILL_ROLLUP_HISTORY_SQL,
        "fleet_health_from_telemetry": FLEET_HEALTH_FROM_TELEMETRY_SQL,
        "fleet_totals_from_telemetry": FLEET_TOTALS_FROM_TELEMETRY_SQL,
        "health_ranking": HEALTH_RANKING_SQL,
        "cluster_totals": CLUSTER_TOTALS_SQL,
        "full_history_summary": FULL_HISTORY_SUMMARY_SQL,
        "upsert_node_summary": UPSERT_NODE_SUMMARY_SQL,
        "append_history_idempotent": APPEND_HISTORY_IDEMPOTENT_SQL,
        "quarantine_telemetry": QUARANTINE_TELEMETRY_SQL,
        "read_history": READ_HISTORY_SQL,
        "recent_rows": RECENT_ROWS_SQL,
        "latest_per_node": LATEST_PER_NODE_SQL,
        "live_alerts_from_telemetry": LIVE_ALERTS_FROM_TELEMETRY_SQL,
        "vram_alerts": VRAM_ALERTS_SQL,
        "node_history": NODE_HISTORY_SQL,
        "list_nodes": LIST_NODES_SQL,
        "cluster_overview": CLUSTER_OVERVIEW_SQL,
        "live_poll_cycle": LIVE_POLL_CYCLE_SQL,
        "new_nodes": NEW_NODES_SQL,
        "sort_summary": SORT_SUMMARY_SQL,
        "summary_report": SUMMARY_REPORT_SQL,
        "node_trend": NODE_TREND_SQL,
        "node_trend_all_nodes": NODE_TREND_ALL_NODES_SQL,
        "last_n_per_node": LAST_N_PER_NODE_SQL,
        "drop_repeated_points": DROP_REPEATED_POINTS_SQL,
        "padded_series": PADDED_SERIES_SQL,
        "current_gauges": CURRENT_GAUGES_SQL,
        "batch_row_counts": BATCH_ROW_COUNTS_SQL,
        "repair_replayed_batches": REPAIR_REPLAYED_BATCHES_SQL,
        "clock_skew_by_node": CLOCK_SKEW_BY_NODE_SQL,
        "stale_nodes": STALE_NODES_SQL,
        "gpu_model_changes": GPU_MODEL_CHANGES_SQL,
        "summary_change": SUMMARY_CHANGE_SQL,
        "archive_old_history": ARCHIVE_OLD_HISTORY_SQL,
    }
