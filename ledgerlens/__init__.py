"""ledgerlens: invoice, account and order reporting on Spark DataFrames.

The library reads raw billing tables (territories, accounts, invoices) and a
small order/event/document star schema, and builds reports from Spark's own
expressions: grouped summaries, column profiles, key audits, distributions,
subtotals, cross-tabulations, rankings, period trends, deduplication, loads,
merges and streaming totals. Every report is a lazy DataFrame; Catalyst picks
the physical plan.
"""

__version__ = "0.1.0"
