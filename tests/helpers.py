"""Builders for small in-memory inputs used across the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetscope.schema import HISTORY_SCHEMA, LANDED_SCHEMA, TELEMETRY_FIELDS

UTC = dt.timezone.utc


def landed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Landed telemetry rows; unspecified fields are null."""
    out = []
    for r in rows:
        vals = {f: None for f in TELEMETRY_FIELDS}
        vals["source_file"] = r.get("source_file", "raw_logs/log_test.json")
        vals["file_modified"] = r.get("file_modified", dt.datetime(2026, 11, 1, tzinfo=UTC))
        vals.update(r)
        out.append(tuple(vals[f.name] for f in LANDED_SCHEMA.fields))
    return spark.createDataFrame(out, LANDED_SCHEMA)


def history(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """History rows; unspecified columns are null."""
    out = []
    for r in rows:
        vals = {f.name: None for f in HISTORY_SCHEMA.fields}
        vals.update(r)
        out.append(tuple(vals[f.name] for f in HISTORY_SCHEMA.fields))
    return spark.createDataFrame(out, HISTORY_SCHEMA)


def rows_by(df: DataFrame, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
