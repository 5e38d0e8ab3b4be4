"""Repairing history after replayed micro-batches.

A replayed batch appended every row of the batch again under new ids. Two rows are
copies when they agree on every column but `id` (nulls equal nulls); the first
delivery (lowest id) is kept. Rows of one batch that differ in any value, such as a
node's two GPU models, are all kept.

The repair is one aggregation keyed by all value columns: it combines partially in
every task before the shuffle, so even a group of copies holding a large share of
the table never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.schema import HISTORY_COLUMNS, TELEMETRY_FIELDS


def repair_replayed_batches(history: DataFrame) -> DataFrame:
    """History without replayed copies, each kept row unchanged."""
    values = [c for c in HISTORY_COLUMNS if c != "id"]
    firsts = history.groupBy(*values).agg(F.min("id").alias("id"))
    return firsts.select(*HISTORY_COLUMNS)


def first_landed(landed: DataFrame) -> DataFrame:
    """Landed records once each, from the file that landed first, with the number of `copies`.

    Copies agree in all record fields; null equals null. On a tie the file whose name
    sorts first counts.
    """
    first = F.min(F.struct("file_modified", "source_file")).alias("first")
    kept = landed.groupBy(*TELEMETRY_FIELDS).agg(first, F.count("*").alias("copies"))
    return kept.select(*TELEMETRY_FIELDS, "first.source_file", "first.file_modified", "copies")
