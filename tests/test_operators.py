"""Operators against brute-force Python versions on small rows that include
nulls, NaN, -0.0, ties and repeated rows."""

from __future__ import annotations

import datetime
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.sources.tables import read_table


def _interp(values, p):
    xs = sorted(values)
    h = p * (len(xs) - 1)
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def _brute_sessions(rows, gap):
    out = {}
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key)
        index, prev = 0, None
        for t in times:
            if prev is None or (t - prev).total_seconds() * 1e6 > gap:
                index += 1
            out.setdefault((key, index), []).append(t)
            prev = t
    return {k: (min(v), max(v), len(v)) for k, v in out.items()}


def test_delays_ignore_session_time_zone(spark):
    from ledgerlens.functions.calendar import delay_micros, months_between_starts
    # 2024-03-10 02:30 does not exist in America/Los_Angeles (clocks skip an hour)
    rows = [(datetime.datetime(2024, 3, 10, 1, 30), datetime.datetime(2024, 3, 10, 2, 30),
             datetime.date(2023, 11, 1), datetime.date(2024, 3, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, m1 date, m2 date")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(delay_micros("a", "b").alias("d"),
                          months_between_starts("m1", "m2").alias("m")).first()
            assert (r["d"], r["m"]) == (3_600_000_000, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_join_on_keys_matches_null_keys(spark):
    from ledgerlens.operators.joins import join_on_keys
    left = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("a", 20), ("c", 30)], "k string, y int")
    inner = sorted((r["k"] or "", r["x"], r["y"]) for r in join_on_keys(left, right, ["k"]).collect())
    assert inner == [("", 1, 10), ("a", 2, 20)]
    full = sorted((r["k"] or "", r["x"] or 0, r["y"] or 0)
                  for r in join_on_keys(left, right, ["k"], "full_outer").collect())
    assert full == [("", 1, 10), ("a", 2, 20), ("b", 3, 0), ("c", 0, 30)]
    right_only = sorted(r["k"] or "" for r in join_on_keys(left, right, ["k"], "right").collect())
    assert right_only == ["", "a", "c"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_are_read_in_splits_that_fit_a_task(spark, sf0001):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for asked, kept in (("128m", str(16 * 1024 ** 2)), ("4m", "4m")):
            spark.conf.set(setting, asked)
            read_table(spark, sf0001, "invoices")
            assert spark.conf.get(setting) == kept
    finally:
        spark.conf.set(setting, before)


def test_rows_of_a_large_row_group_are_spread_over_tasks(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "rows.parquet")
    spark.range(20_000).selectExpr("id div 10000 * id as id").coalesce(1).write.parquet(path)
    table = spark.read.parquet(path)
    assert session.spread_rows(table, path) is table
    monkeypatch.setattr(session, "SPLIT_BYTES", 10_000)
    spread = session.spread_rows(table, path)
    # Half of the rows are copies of one row.
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 2 * min(sizes)
    assert sorted(spread.collect()) == sorted(table.collect())
