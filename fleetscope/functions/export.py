"""JSON export of result rows, the form the read endpoints serve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_json_row(columns: Sequence[str]) -> Column:
    """One JSON object per row with every column as a key; nulls stay as JSON null.

    Numbers are written as JSON numbers in their shortest exact form, text as JSON
    strings (non-ASCII kept as is).
    """
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def to_json_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """(key, json) rows for every row of `df`, or just json when no key is given."""
    json = to_json_row(df.columns).alias("json")
    return df.select(key, json) if key else df.select(json)
