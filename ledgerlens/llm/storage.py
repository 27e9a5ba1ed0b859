"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder on shared storage and read it back.

    Later steps then start from the written rows, so a lost executor costs the
    tasks it was running and never the steps before them.
    """
    path = run_folder(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Up to so many keys are sent to every executor instead of shuffling the rows they are looked up for.
BROADCAST_KEYS = 500_000


def _few(keys: DataFrame) -> DataFrame:
    """``keys``, marked for broadcasting if they are few; they should be a saved table."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def having_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among the integer ``keys``."""
    return rows.join(_few(keys), key, "left_semi")


def without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among the integer ``keys``."""
    return rows.join(_few(keys), key, "left_anti")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has a column of that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
