"""Approximate and sampled reports stay within their stated error bounds."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import invoice_reports
from ledgerlens.sources.tables import read_table


def _amounts_by_channel(spark, data_dir):
    rows = read_table(spark, data_dir, "invoices").select("channel", "amount").collect()
    out: dict = {}
    for r in rows:
        a = r["amount"]
        if a is not None and not math.isnan(a):
            out.setdefault(r["channel"], []).append(a)
    return out


def test_approx_quantiles_within_rank_error(spark, odd):
    by_channel = _amounts_by_channel(spark, odd)
    got = invoice_reports.invoice_amount_quantiles_approx(spark, odd).collect()
    assert {r["channel"] for r in got} >= set(by_channel)
    for r in got:
        xs = sorted(by_channel.get(r["channel"], []))
        n = len(xs)
        assert r["n"] == n
        if n == 0:
            assert r["p50"] is None
            continue
        assert r["p50"] <= r["p90"] <= r["p99"]
        for p, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            target = math.ceil(p * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions, f"{v} is not one of the amounts"
            assert min(abs(pos - target) for pos in positions) <= 0.01 * n


def test_distinct_accounts_within_five_percent(spark, odd):
    inv = read_table(spark, odd, "invoices").where(
        F.col("issued_at").isNotNull() & F.col("account_id").isNotNull())
    exact = {r["m"]: (r["rows"], r["accounts"]) for r in inv.groupBy(
        F.trunc(F.col("issued_at").cast("date"), "month").alias("m")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("account_id").alias("accounts")).collect()}
    got = invoice_reports.distinct_accounts_approx(spark, odd).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, accounts = exact[r["issue_month"]]
        assert r["exact_rows"] == rows
        if accounts < 100:
            assert r["approx_accounts"] == accounts
        assert abs(r["approx_accounts"] - accounts) <= 0.05 * accounts


def test_heavy_hitters_bounds(spark, odd):
    ids = [r["account_id"] for r in read_table(spark, odd, "invoices").select("account_id").collect()
           if r["account_id"] is not None]
    counts, n = Counter(ids), len(ids)
    got = {r["account_id"]: r["est_rows"]
           for r in invoice_reports.heavy_hitter_accounts_approx(spark, odd).collect()}
    for acc, c in counts.items():
        if c >= 0.01 * n:
            assert acc in got
        if c < 0.005 * n:
            assert acc not in got
    for acc, est in got.items():
        assert abs(est - counts[acc]) <= 0.005 * n
    assert max(counts.values()) >= 0.05 * n and max(counts, key=counts.get) in got


def test_stratified_sample_size_and_rows(spark, odd):
    inv = read_table(spark, odd, "invoices")
    full = Counter(tuple(r) for r in inv.collect())
    sample = invoice_reports.invoice_stratified_sample(spark, odd).collect()
    again = invoice_reports.invoice_stratified_sample(spark, odd).collect()
    assert sorted(map(tuple, sample), key=repr) == sorted(map(tuple, again), key=repr)
    kept = Counter(tuple(r) for r in sample)
    assert all(full[row] >= c for row, c in kept.items())
    per_channel = Counter(r["channel"] for r in inv.select("channel").collect())
    kept_channel = Counter(r["channel"] for r in sample)
    for ch, n in per_channel.items():
        bound = 4 * math.sqrt(0.01 * 0.99 * n) + 2
        assert abs(kept_channel.get(ch, 0) - 0.01 * n) <= bound


def test_stratified_sample_does_not_depend_on_file_splits(spark, sf001):
    samples = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(repr, invoice_reports.invoice_stratified_sample(spark, sf001).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] != []
