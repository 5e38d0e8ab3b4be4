"""Giving memory back to the machine from Python workers, which Spark keeps between tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_memory() -> None:
    """Return what this process has freed but still holds, as far as its C library can."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)
