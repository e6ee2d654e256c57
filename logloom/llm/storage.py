"""Intermediate tables and the names of added columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logloom.session import stored


__all__ = ["free_name", "stored"]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
