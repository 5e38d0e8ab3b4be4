"""End-to-end jobs over a data folder.

Each job takes a Spark session and the folder that holds the monitor's tables
(`telemetry`, `telemetry_files`, `performance_summary`, `known_nodes`, one
`<name>.parquet` each) and returns its result as a DataFrame. Jobs that store
results (history, quarantine, snapshots, exports) write them into a fresh run
folder under the session's workspace and return what they stored.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.config import DEFAULT_LIMITS
from fleetscope.functions.export import to_json_rows
from fleetscope.operators import alert_coverage, archive, dedup, fleet_checks, fleet_trends, forecast, repairs, reports, rollup, screen, series, summary, views
from fleetscope.schema import HISTORY_COLUMNS, HISTORY_SCHEMA, KNOWN_NODES_SCHEMA, QUARANTINE_COLUMNS, STORED_SUMMARY_SCHEMA
from fleetscope.session import new_run_dir
from fleetscope.sources import files, sinks, tables
from fleetscope.streaming.monitor import MonitorPaths, refresh_summary

# Parameters of the single-node reads, as the dashboards call them.
DEFAULT_NODE = "vLLM-Node-000000"


# ---------------------------------------------------------------------------
# Inputs


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_history(spark, tables.table_path(data_dir, "performance_summary"))


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "telemetry")


def telemetry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "telemetry_files")


def live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tail of stored history that holds the live view's newest rows."""
    path = tables.table_path(data_dir, "performance_summary")
    stats = tables.parquet_column_stats(spark, path, "id")
    return views.newest_tail(history(spark, data_dir), DEFAULT_LIMITS.live_horizon, stats)


def known_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "known_nodes")


def new_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows the landed telemetry rolls up into (5-second landing batches)."""
    return rollup.rollup_landed(screen.accepted_telemetry(telemetry(spark, data_dir)))


def files_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows rolled up straight from the upload files (5-second landing batches)."""
    landed = files.landed_records(telemetry_files(spark, data_dir))
    return rollup.rollup_landed(screen.accepted_telemetry(landed))


def appended_history(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows of batches the new rows do not cover, plus every new row, with the history columns that these have."""
    covered = new.select("batch_id").distinct()
    columns = [c for c in HISTORY_COLUMNS if c in new.columns]
    return stored.join(covered, "batch_id", "left_anti").select(*columns).unionByName(new.select(*columns))


# ---------------------------------------------------------------------------
# Ingest and backfill


def parse_telemetry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every upload file, parsed under the fixed schema."""
    return files.parse_listing(telemetry_files(spark, data_dir))


def quarantine_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records history cannot store, with the reason; written to a quarantine table."""
    rejected = screen.rejected_telemetry(telemetry(spark, data_dir))
    out = new_run_dir(spark, "quarantine")
    sinks.append_table(rejected, out)
    return spark.read.schema(rejected.schema).parquet(out).select(*QUARANTINE_COLUMNS)


def _backfill(spark: SparkSession, landed: DataFrame, job: str) -> DataFrame:
    """Read and screen the records once, then split them into quarantine and history."""
    run = new_run_dir(spark, job)
    screened = landed.select(*rollup.ROLLUP_FIELDS, "source_file", "file_modified", screen.reject_reason().alias("reject_reason"))
    sinks.append_table(screened, f"{run}/screened")
    screened = spark.read.schema(screened.schema).parquet(f"{run}/screened")
    sinks.append_table(screened.where("reject_reason is not null").select(*QUARANTINE_COLUMNS), f"{run}/quarantine")
    sinks.write_history(rollup.rollup_landed(screened.where("reject_reason is null")), f"{run}/history")
    return sinks.read_history_store(spark, f"{run}/history")


def backfill_rollup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed telemetry rolled up per 5-second landing batch into a history store."""
    return _backfill(spark, telemetry(spark, data_dir), "backfill_rollup_history")


def backfill_files_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload files parsed, screened and rolled up per landing batch into a history store."""
    landed = files.landed_records(telemetry_files(spark, data_dir))
    return _backfill(spark, landed, "backfill_files_rollup")


def append_history_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history plus the landed telemetry's batches; a batch delivered again replaces its rows."""
    run = new_run_dir(spark, "append_history_idempotent")
    store = f"{run}/history"
    sinks.write_history(history(spark, data_dir), store)
    sinks.write_history(new_history_rows(spark, data_dir), store)
    return sinks.read_history_store(spark, store)


def repair_replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history without the rows replayed batches appended a second time, rewritten."""
    run = new_run_dir(spark, "repair_replayed_batches")
    repaired = dedup.repair_replayed_batches(history(spark, data_dir))
    sinks.write_history(repaired, f"{run}/history")
    return sinks.read_history_store(spark, f"{run}/history")


def read_history(spark: SparkSession, data_dir: str, ranges: int = 8) -> DataFrame:
    """The whole stored history, every row once, schema as stored, as `ranges` parallel
    scans of batch_id ranges. Each scan is itself split into tasks by file and row group."""
    return tables.read_history_ranges(spark, tables.table_path(data_dir, "performance_summary"), ranges)


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct nodes per stored batch."""
    return rollup.batch_row_counts(history(spark, data_dir))


def history_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows as JSON objects (nulls kept), also written as JSON lines."""
    out = to_json_rows(history(spark, data_dir), key="id")
    run = new_run_dir(spark, "history_json_export")
    sinks.write_json_lines(out, f"{run}/json")
    return out


# ---------------------------------------------------------------------------
# Summary


def refresh_node_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the node summary from all stored history and publish it as a new snapshot."""
    run = new_run_dir(spark, "refresh_node_summary")
    refresh_summary(history(spark, data_dir), f"{run}/node_summary")
    published = sinks.read_snapshot(spark, f"{run}/node_summary")
    if published is None:
        # Empty history and no earlier summary: nothing was published.
        return spark.createDataFrame([], STORED_SUMMARY_SCHEMA)
    return published.select(*STORED_SUMMARY_SCHEMA.fieldNames())


def health_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet nodes ranked worst health first, from the summary of all history."""
    return views.health_ranking(summary.node_summary(history(spark, data_dir)))


def full_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node summary over stored history with the landed telemetry's batches appended."""
    rows = appended_history(history(spark, data_dir), new_history_rows(spark, data_dir))
    return summary.node_summary(rows)


def upsert_node_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the landed telemetry's batches into a stored summary, touching only their nodes.

    New rows replace the stored rows of their batches. Nodes with new or replaced rows are
    summarised again from the rows that remain and the new ones; all others keep the
    stored summary's values, so merging the same telemetry again changes nothing.
    """
    run = new_run_dir(spark, "upsert_node_summary")
    stored = history(spark, data_dir)
    sinks.publish_snapshot(summary.node_summary(stored), f"{run}/node_summary")
    published = sinks.read_snapshot(spark, f"{run}/node_summary")
    # No summary reads arrival ids; giving them would shuffle and sort all new rows once more.
    sinks.append_table(new_history_rows(spark, data_dir).drop("id"), f"{run}/new")
    new = spark.read.parquet(f"{run}/new")
    replaced = stored.join(new.select("batch_id").distinct(), "batch_id", "left_semi")
    touched = new.select("instance_id").union(replaced.select("instance_id")).distinct()
    remaining = appended_history(stored.join(touched, "instance_id", "left_semi"), new)
    merged = published.join(touched, "instance_id", "left_anti").unionByName(summary.node_summary(remaining))
    sinks.publish_snapshot(merged, f"{run}/node_summary")
    return sinks.read_snapshot(spark, f"{run}/node_summary")


def summary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node, the health score before and after the landed telemetry's batches are appended."""
    stored = history(spark, data_dir)
    after = summary.node_summary(appended_history(stored, new_history_rows(spark, data_dir)))
    return summary.summary_change(summary.node_summary(stored), after)


def fleet_health_from_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed telemetry -> batch rollup -> node summary -> fleet ranking, worst first."""
    return views.health_ranking(summary.node_summary(new_history_rows(spark, data_dir)))


def fleet_health_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload files -> parse -> screen -> batch rollup -> node summary -> fleet ranking."""
    return views.health_ranking(summary.node_summary(files_history_rows(spark, data_dir)))


def fleet_totals_from_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet headline figures computed end to end from landed telemetry."""
    return reports.cluster_totals(fleet_health_from_telemetry(spark, data_dir))


def cluster_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet headline figures over the ranked fleet summary."""
    return reports.cluster_totals(health_ranking(spark, data_dir))


def sort_summary(spark: SparkSession, data_dir: str, sort_col: str = "avg_kv_hit_rate",
                 ascending: bool = True) -> DataFrame:
    """The ranked summary re-sorted by one metric (here KV hit rate, ascending)."""
    return views.sort_summary(health_ranking(spark, data_dir), sort_col, ascending)


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary page table."""
    return reports.summary_report(health_ranking(spark, data_dir))


# ---------------------------------------------------------------------------
# Live reads


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest 200 history rows, newest first."""
    return views.recent_rows(live_history(spark, data_dir))


def latest_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's newest row among the newest 200 rows."""
    return views.latest_per_node(live_history(spark, data_dir)).select("position", *views.LIVE_COLUMNS)


def node_history(spark: SparkSession, data_dir: str, instance_id: str = DEFAULT_NODE, limit: int = 0) -> DataFrame:
    """One node's history rows (all of them by default), oldest first."""
    return views.node_history(history(spark, data_dir), instance_id, limit).select(
        "position", *views.NODE_HISTORY_COLUMNS
    )


def list_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node list."""
    return views.list_nodes(history(spark, data_dir))


def cluster_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live overview table."""
    return reports.cluster_overview(views.latest_per_node(live_history(spark, data_dir)))


def vram_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live VRAM alerts for all nodes."""
    return views.vram_alerts(views.latest_per_node(live_history(spark, data_dir)))


def recent_landed_history(spark: SparkSession, data_dir: str, horizon: int = DEFAULT_LIMITS.live_horizon) -> DataFrame:
    """History rows of the newest landing batches: enough for a live view of `horizon` rows.

    Every batch rolls up into at least one row, so the `horizon` newest rows lie in
    the `horizon` newest batches. Those are looked for in the last hour first, then in
    spans eight times as long each, so that older telemetry is not read (the time
    filter reaches the scan); only what landed since the oldest of them is rolled up.
    """
    accepted = screen.accepted_telemetry(telemetry(spark, data_dir))
    now, hours = int(time.time()), 1
    while (since := now - 3600 * hours) > 0:
        landed = accepted.where(F.col("file_modified") >= F.timestamp_seconds(F.lit(since)))
        batches = landed.select(rollup.landing_batch_id("file_modified").alias("b")).distinct()
        found, oldest = batches.orderBy(F.col("b").desc()).limit(horizon).agg(F.count("b"), F.min("b")).first()
        if found == horizon:
            start = F.timestamp_seconds(F.lit(int(oldest) * DEFAULT_LIMITS.batch_seconds))
            return rollup.rollup_landed(accepted.where(F.col("file_modified") >= start))
        hours *= 8
    return rollup.rollup_landed(accepted)


def live_alerts_from_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live VRAM alerts computed end to end from landed telemetry."""
    return views.vram_alerts(views.latest_per_node(recent_landed_history(spark, data_dir)))


def new_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live node labels the known-node set lacks."""
    latest = views.latest_per_node(live_history(spark, data_dir))
    return views.new_nodes(latest, known_nodes(spark, data_dir))


def update_known_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known-node set grown with newly seen live labels, written back as a snapshot."""
    latest = views.latest_per_node(live_history(spark, data_dir))
    known = known_nodes(spark, data_dir)
    grown = views.grow_known_nodes(known, views.new_nodes(latest, known)).checkpoint(eager=True)
    run = new_run_dir(spark, "update_known_nodes")
    sinks.publish_snapshot(grown, f"{run}/known_nodes", KNOWN_NODES_SCHEMA)
    return grown


def live_poll_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dashboard poll: overview rows with their status, novelty and alert flags."""
    latest = views.latest_per_node(live_history(spark, data_dir))
    overview = reports.cluster_overview(latest)
    labels = overview.select("position", F.col("node").alias("label"))
    matches = views.known_labels(labels, known_nodes(spark, data_dir), bounded=True)
    return reports.live_poll_cycle(overview, matches, views.vram_alerts(latest))


def monitored_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live overview with each node's place in the health ranking, from what the monitor stored.

    `data_dir` is the monitor's root. The ranking is that of the last published summary;
    nodes that it lacks, and all nodes before the first summary, have no rank.
    """
    paths = MonitorPaths.under(data_dir)
    stored = sinks.history_exists(spark, paths.history)
    latest = views.latest_per_node(live_history(spark, data_dir) if stored else spark.createDataFrame([], HISTORY_SCHEMA))
    published = sinks.read_snapshot(spark, paths.summary)
    ranking = views.health_ranking(spark.createDataFrame([], STORED_SUMMARY_SCHEMA) if published is None else published)
    ranks = ranking.select("instance_id", F.col("position").alias("health_rank"), "health_score")
    places = latest.select("position", "instance_id").join(ranks, "instance_id", "left").drop("instance_id")
    return reports.cluster_overview(latest).join(places, "position")


# ---------------------------------------------------------------------------
# Series


def node_trend(spark: SparkSession, data_dir: str, instance_id: str = DEFAULT_NODE) -> DataFrame:
    """One node's trend chart data (60 newest points)."""
    return series.node_trend(history(spark, data_dir), instance_id, DEFAULT_LIMITS.trend_points)


def node_trend_all_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend chart data for every listed node at once."""
    return series.node_trend_all_nodes(history(spark, data_dir), DEFAULT_LIMITS.trend_points)


def last_n_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live chart preload: each listed node's 20 newest rows, oldest first."""
    return series.last_n_per_node(history(spark, data_dir), DEFAULT_LIMITS.chart_points)


def drop_repeated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """History points without consecutive repeats of a node's time text."""
    return series.drop_repeated_points(history(spark, data_dir))


def padded_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty right-aligned chart slots per listed node."""
    return series.padded_series(history(spark, data_dir), DEFAULT_LIMITS.chart_points)


def current_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current gauge readings per listed node."""
    s = series.padded_series(history(spark, data_dir), DEFAULT_LIMITS.chart_points)
    return series.current_gauges(s, DEFAULT_LIMITS.chart_points)


def live_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live chart's series per node label after all polls: preload plus what each poll added, 20 slots."""
    polls = tables.read_table(spark, data_dir, "dashboard_polls")
    return series.live_chart_series(history(spark, data_dir), polls, DEFAULT_LIMITS.chart_points)


# ---------------------------------------------------------------------------
# Fleet hygiene


def clock_skew_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node: landing lag of its accepted records, late records and clocks running ahead."""
    return fleet_checks.clock_skew_by_node(screen.accepted_telemetry(telemetry(spark, data_dir)))


def stale_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known and listed nodes with how far their last batch is behind, and whether they went silent."""
    stats = tables.parquet_column_stats(spark, tables.table_path(data_dir, "performance_summary"), "batch_id")
    return fleet_checks.stale_nodes(history(spark, data_dir), known_nodes(spark, data_dir), newest_batch=stats["hi"])


def gpu_model_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes whose history holds more than one GPU model, per model."""
    return fleet_checks.gpu_model_changes(history(spark, data_dir))


def ingest_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: upload files by shape, records, screening outcome and re-uploads."""
    return fleet_checks.ingest_quality_by_day(telemetry_files(spark, data_dir))


# ---------------------------------------------------------------------------
# Capacity, latency and incidents


def summary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node, how its health score and the score's terms changed between the two newest published summaries."""
    return fleet_trends.summary_drift(tables.read_table(spark, data_dir, "summary_snapshots"))


def vram_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of batches that a node spent at VRAM alert level."""
    return fleet_trends.vram_incidents(dedup.repair_replayed_batches(history(spark, data_dir)))


def vram_alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per VRAM incident, how many dashboard polls showed it, and how late the first of them was."""
    polls = tables.read_table(spark, data_dir, "dashboard_polls")
    return alert_coverage.alert_coverage(vram_incidents(spark, data_dir), alert_coverage.shown_alerts(history(spark, data_dir), polls))


def forecast_vram_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest day's rows with the risk of a VRAM alert that earlier days gave them.

    Also written: the forecast's error on that day, and each node's risk on the day after it.
    """
    run = new_run_dir(spark, "forecast_vram_alerts")
    rows = forecast.with_alert(dedup.repair_replayed_batches(history(spark, data_dir)))
    past, newest = forecast.split_newest_day(rows)
    risks = forecast.with_risk(newest.select("id", "instance_id", "gpu_model", "batch_id", "alert"), past).drop("gpu_model")
    sinks.append_table(risks, f"{run}/newest_day")
    risks = spark.read.schema(risks.schema).parquet(f"{run}/newest_day")
    sinks.append_table(forecast.forecast_error(risks), f"{run}/error")
    sinks.append_table(forecast.next_day(rows), f"{run}/next_day")
    return risks


def node_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile of both latencies per node and UTC day."""
    return fleet_trends.latency_percentiles(screen.accepted_telemetry(telemetry(spark, data_dir)))


def fleet_capacity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: reporting, overloaded and idle nodes, and the work they did."""
    return fleet_trends.capacity_by_hour(screen.accepted_telemetry(telemetry(spark, data_dir)))


def dedupe_landed_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed telemetry with each record once, written as a cleaned table."""
    clean = dedup.first_landed(screen.accepted_telemetry(telemetry(spark, data_dir)))
    out = new_run_dir(spark, "dedupe_landed_telemetry")
    sinks.append_table(clean, out)
    return spark.read.schema(clean.schema).parquet(out)


# ---------------------------------------------------------------------------
# Repairs


def archive_old_history(spark: SparkSession, data_dir: str, keep_days: int = 7) -> DataFrame:
    """Daily totals per node in place of history rows older than a week.

    The archive, the remaining history and the summary over both go to a new folder, the
    summary last. The history read stays as it is, so a run that stops midway or is repeated
    loses and doubles nothing; take the new folder once it has a summary.
    """
    run = new_run_dir(spark, "archive_old_history")
    old, recent = archive.split_by_age(history(spark, data_dir), keep_days)
    sinks.append_table(archive.daily_totals(old), f"{run}/archive")
    totals = spark.read.parquet(f"{run}/archive")
    sinks.write_history(recent, f"{run}/history")
    summary_ = archive.summary_with_archive(totals, sinks.read_history_store(spark, f"{run}/history"))
    sinks.publish_snapshot(summary_.withColumn("computed_at", F.current_timestamp()), f"{run}/node_summary", STORED_SUMMARY_SCHEMA)
    return archive.archive_report(totals)


def one_id_per_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history with one id for each machine, written anew with its list of spellings and its node summary."""
    run = new_run_dir(spark, "one_id_per_node")
    stored = history(spark, data_dir)
    sinks.append_table(repairs.spellings(stored), f"{run}/spellings")
    renamed = repairs.with_one_id_per_node(stored, spark.read.parquet(f"{run}/spellings"))
    sinks.write_history(renamed.drop("stored_id"), f"{run}/history")
    refresh_summary(sinks.read_history_store(spark, f"{run}/history"), f"{run}/node_summary")
    return renamed


def recover_quarantined_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of the batches that quarantined records belong to, once those got their node id back.

    Replaces these batches in stored history, and keeps in quarantine what can't be recovered.
    """
    run = new_run_dir(spark, "recover_quarantined_telemetry")
    landed = telemetry(spark, data_dir)
    sinks.write_history(rollup.rollup_landed(screen.accepted_telemetry(landed)), f"{run}/history")
    sinks.append_table(repairs.rebuilt_batches(landed), f"{run}/rebuilt")
    rebuilt = spark.read.parquet(f"{run}/rebuilt")
    sinks.write_history(rebuilt.drop("recovered"), f"{run}/history")
    sinks.append_table(screen.rejected_telemetry(repairs.unrecovered_telemetry(landed)), f"{run}/quarantine")
    return rebuilt


def underperforming_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and GPU model, its throughput against that of other nodes under the same load."""
    return repairs.throughput_against_peers(screen.accepted_telemetry(telemetry(spark, data_dir)))
