"""Command line and session helpers."""

from __future__ import annotations

import os

from ledgerlens.__main__ import main
from ledgerlens.catalog import REPORTS
from ledgerlens.session import shuffle_partitions_for


def test_list_prints_every_report(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(REPORTS)


def test_unknown_report_is_refused(capsys):
    assert main(["run", "no_such_report", "/nowhere"]) == 2
    assert "unknown report" in capsys.readouterr().err


def test_run_writes_a_new_folder(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "rollup")
    assert main(["run", "invoice_rollup", sf0001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == REPORTS["invoice_rollup"].job(spark, sf0001).count()


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(10 ** 6) == 200
    assert shuffle_partitions_for(100 * 1024 ** 4) == 102_400
