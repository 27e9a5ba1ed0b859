"""Shared pieces of the invoice plans: table access and the version order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import nan_as_null
from ledgerlens.session import spread_rows, table_path
from ledgerlens.sources.tables import read_table

INVOICE_COLUMNS = ["invoice_id", "account_id", "issued_at", "loaded_at", "channel", "status",
                   "amount", "note"]

# Accepted values of the invoice code columns, compared exactly as stored.
CHANNELS = ["web", "store", "phone", "partner"]
STATUSES = ["paid", "open", "void", "disputed"]
# Known account segments after trimming and lower-casing.
SEGMENTS = ["enterprise", "smb", "public", "consumer"]


def invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoices for reports that compare or sort whole rows, in tasks of bounded size."""
    return spread_rows(invoices(spark, data_dir), table_path(data_dir, "invoices"))


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def territories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "territories")


def version_order() -> list[str | Column]:
    """Which of an invoice's rows is later: loaded_at, then amount (null and NaN
    lowest), status, channel and note; the remaining columns only make the
    order total so the pick is reproducible."""
    return ["loaded_at", nan_as_null(F.col("amount")), "status", "channel", "note", "account_id",
            "issued_at", F.isnan(F.col("amount"))]


def unpack(struct_col: str, columns: list[str], prefix: str = "") -> list[Column]:
    return [F.col(f"{struct_col}.{c}").alias(f"{prefix}{c}") for c in columns]
