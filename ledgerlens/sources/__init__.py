"""Readers for the billing and order tables, each with a declared schema."""

from ledgerlens.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
