"""Data-quality reports on the raw invoice and account tables.

These jobs look at the tables as loaded: rule checks, key audits, exact
copies, re-sent versions, column profiles and missing-value rates. Each
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month_start
from ledgerlens.functions.money import is_amount
from ledgerlens.functions.strings import clean_code
from ledgerlens.functions.text import fold_name_udf
from ledgerlens.operators.profile import column_profile
from ledgerlens.operators.versions import exact_copies, version_extremes
from ledgerlens.session import cut_lineage, run_folder
from ledgerlens.plans.common import (CHANNELS, INVOICE_COLUMNS, SEGMENTS, STATUSES, accounts,
                                     invoice_rows, invoices, territories, unpack, version_order)

# ---------------------------------------------------------------- rule checks

RULES = ["null_account", "unknown_account", "null_issued", "bad_amount", "bad_channel",
         "bad_status"]


def check_invoice_rows(inv: DataFrame, acc: DataFrame) -> DataFrame:
    """Invoice rows with ``failed_rules``: the names of the rules each row breaks.

    The account lookup is a left join on account_id; adaptive execution
    broadcasts the ids when they turn out small and otherwise splits a hot
    account's partition across tasks. It splits only plain joins of two shuffled
    tables, so the distinct ids are written first.
    """
    known = cut_lineage(acc.select(F.col("account_id").alias("__known_id")).where(
        F.col("__known_id").isNotNull()).dropDuplicates())
    rows = inv.join(known, inv["account_id"] == known["__known_id"], "left")
    checks = [
        ("null_account", F.col("account_id").isNull()),
        ("unknown_account", F.col("account_id").isNotNull() & F.col("__known_id").isNull()),
        ("null_issued", F.col("issued_at").isNull()),
        ("bad_amount", ~is_amount("amount")),
        ("bad_channel", F.col("channel").isNull() | ~F.col("channel").isin(*CHANNELS)),
        ("bad_status", F.col("status").isNull() | ~F.col("status").isin(*STATUSES)),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                      lambda x: x.isNotNull())
    return rows.select(*INVOICE_COLUMNS, failed.alias("failed_rules"))


def rule_counts(checked: DataFrame) -> DataFrame:
    """Rows failing each rule (all six rules always present) plus the 'valid' count."""
    per_rule = (checked.select(F.explode("failed_rules").alias("rule"))
                       .groupBy("rule").agg(F.count(F.lit(1)).alias("row_count")))
    valid = (checked.where(F.size("failed_rules") == 0)
                    .agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit("valid").alias("rule"), "row_count"))
    names = checked.sparkSession.createDataFrame([(r,) for r in RULES], "rule string")
    every_rule = names.join(per_rule, "rule", "left").select(
        "rule", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    return every_rule.unionByName(valid.select("rule", F.col("row_count").cast("bigint")))


INVOICE_LOAD_VALIDATE_SQL = """
WITH checked AS (
  SELECT i.account_id IS NULL AS null_account,
         i.account_id IS NOT NULL AND k.account_id IS NULL AS unknown_account,
         i.issued_at IS NULL AS null_issued,
         i.amount IS NULL OR isnan(i.amount) AS bad_amount,
         i.channel IS NULL OR i.channel NOT IN ('web', 'store', 'phone', 'partner') AS bad_channel,
         i.status IS NULL OR i.status NOT IN ('paid', 'open', 'void', 'disputed') AS bad_status
  FROM invoices i
  LEFT JOIN (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL) k
    ON i.account_id = k.account_id
)
SELECT 'null_account' AS rule, CAST(count(*) FILTER (WHERE null_account) AS BIGINT) AS row_count FROM checked
UNION ALL SELECT 'unknown_account', CAST(count(*) FILTER (WHERE unknown_account) AS BIGINT) FROM checked
UNION ALL SELECT 'null_issued', CAST(count(*) FILTER (WHERE null_issued) AS BIGINT) FROM checked
UNION ALL SELECT 'bad_amount', CAST(count(*) FILTER (WHERE bad_amount) AS BIGINT) FROM checked
UNION ALL SELECT 'bad_channel', CAST(count(*) FILTER (WHERE bad_channel) AS BIGINT) FROM checked
UNION ALL SELECT 'bad_status', CAST(count(*) FILTER (WHERE bad_status) AS BIGINT) FROM checked
UNION ALL SELECT 'valid', CAST(count(*) FILTER (WHERE NOT (null_account OR unknown_account OR null_issued
  OR bad_amount OR bad_channel OR bad_status)) AS BIGINT) FROM checked
"""

# ------------------------------------------------------------------ key audit


def invoice_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated invoice ids, invoices citing unknown accounts, accounts citing
    unknown territories. Clean input gives no rows.

    Invoices are counted per id first (map-side combined), so joins and the
    hot account only ever see one row per distinct id.
    """
    inv, acc, ter = invoices(spark, data_dir), accounts(spark, data_dir), territories(spark, data_dir)
    repeated = (inv.groupBy(F.col("invoice_id").alias("key_value"))
                   .agg(F.count(F.lit(1)).alias("row_count"))
                   .where(F.col("row_count") > 1)
                   .select(F.lit("repeated_key").alias("check"), "key_value", "row_count"))
    per_account = (inv.where(F.col("account_id").isNotNull())
                      .groupBy(F.col("account_id").alias("key_value"))
                      .agg(F.count(F.lit(1)).alias("row_count")))
    orphan_account = (per_account
                      .join(acc.select(F.col("account_id").alias("key_value")), "key_value",
                            "left_anti")
                      .select(F.lit("orphan_account").alias("check"), "key_value", "row_count"))
    per_territory = (acc.where(F.col("territory_id").isNotNull())
                        .groupBy(F.col("territory_id").alias("key_value"))
                        .agg(F.count(F.lit(1)).alias("row_count")))
    orphan_territory = (per_territory
                        .join(ter.select(F.col("territory_id").alias("key_value")), "key_value",
                              "left_anti")
                        .select(F.lit("orphan_territory").alias("check"), "key_value",
                                "row_count"))
    return repeated.unionByName(orphan_account).unionByName(orphan_territory)


INVOICE_KEY_AUDIT_SQL = """
SELECT 'repeated_key' AS "check", invoice_id AS key_value, count(*) AS row_count
FROM invoices GROUP BY invoice_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_account', account_id, count(*) FROM invoices
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
GROUP BY account_id
UNION ALL
SELECT 'orphan_territory', territory_id, count(*) FROM accounts
WHERE territory_id IS NOT NULL
  AND territory_id NOT IN (SELECT territory_id FROM territories WHERE territory_id IS NOT NULL)
GROUP BY territory_id
"""

# ---------------------------------------------------------------- exact copies


def invoice_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows delivered more than once, with their number of copies."""
    return exact_copies(invoice_rows(spark, data_dir)).where(F.col("copies") >= 2)


INVOICE_EXACT_DUPLICATES_SQL = """
SELECT invoice_id, account_id, issued_at, loaded_at, channel, status, amount, note,
       count(*) AS copies
FROM invoices
GROUP BY ALL
HAVING count(*) >= 2
"""

# ----------------------------------------------------------- current versions


def current_invoices(inv: DataFrame) -> DataFrame:
    """One current row per invoice id: the latest loaded version, exact copies
    collapsed, with ``version_count`` distinct rows seen for the id."""
    ext = version_extremes(inv.select(*INVOICE_COLUMNS), "invoice_id", version_order(),
                           want_first=False)
    return ext.select("invoice_id", *unpack("last", INVOICE_COLUMNS[1:]), "version_count")


def latest_invoices(inv: DataFrame) -> DataFrame:
    """The rows of :func:`current_invoices` without ``version_count``.

    Copies don't change which version is the latest, so no distinct over whole rows comes first.
    """
    ext = version_extremes(inv.select(*INVOICE_COLUMNS), "invoice_id", version_order(), want_first=False, count_col=None)
    return ext.select("invoice_id", *unpack("last", INVOICE_COLUMNS[1:]))


def invoice_current_state(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write the current row per invoice id (see :func:`current_invoices`) to a new
    ``table`` folder and return the written rows."""
    table = table or run_folder(spark, "invoice_current_state")
    current_invoices(invoice_rows(spark, data_dir)).write.parquet(table)
    return spark.read.parquet(table)


INVOICE_CURRENT_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM invoices),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY invoice_id) AS version_count,
         row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC NULLS LAST,
            CASE WHEN isnan(amount) THEN NULL ELSE amount END DESC NULLS LAST,
            status DESC NULLS LAST, channel DESC NULLS LAST, note DESC NULLS LAST,
            account_id DESC NULLS LAST, issued_at DESC NULLS LAST, isnan(amount) DESC NULLS LAST) AS rn
  FROM d
)
SELECT invoice_id, account_id, issued_at, loaded_at, channel, status, amount, note, version_count
FROM ranked WHERE rn = 1
"""


def invoice_resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For invoices sent in several versions: the first and the latest version's
    load time, status and amount, and whether status or amount changed."""
    ext = version_extremes(invoices(spark, data_dir).select(*INVOICE_COLUMNS), "invoice_id",
                           version_order(), count_col="versions")
    return (ext.where(F.col("versions") >= 2)
               .select("invoice_id", "versions",
                       F.col("first.loaded_at").alias("first_loaded_at"),
                       F.col("last.loaded_at").alias("last_loaded_at"),
                       F.col("first.status").alias("first_status"),
                       F.col("last.status").alias("last_status"),
                       F.col("first.amount").alias("first_amount"),
                       F.col("last.amount").alias("last_amount"))
               .withColumn("status_changed",
                           ~F.col("first_status").eqNullSafe(F.col("last_status")))
               .withColumn("amount_changed",
                           ~F.col("first_amount").eqNullSafe(F.col("last_amount"))))


INVOICE_RESEND_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM invoices),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY invoice_id) AS versions,
         row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC NULLS LAST,
            CASE WHEN isnan(amount) THEN NULL ELSE amount END DESC NULLS LAST,
            status DESC NULLS LAST, channel DESC NULLS LAST, note DESC NULLS LAST,
            account_id DESC NULLS LAST, issued_at DESC NULLS LAST, isnan(amount) DESC NULLS LAST) AS rn_last,
         row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at ASC NULLS FIRST,
            CASE WHEN isnan(amount) THEN NULL ELSE amount END ASC NULLS FIRST,
            status ASC NULLS FIRST, channel ASC NULLS FIRST, note ASC NULLS FIRST,
            account_id ASC NULLS FIRST, issued_at ASC NULLS FIRST, isnan(amount) ASC NULLS FIRST) AS rn_first
  FROM d
),
f AS (SELECT * FROM ranked WHERE rn_first = 1 AND versions >= 2),
l AS (SELECT * FROM ranked WHERE rn_last = 1 AND versions >= 2)
SELECT f.invoice_id, f.versions, f.loaded_at AS first_loaded_at, l.loaded_at AS last_loaded_at,
       f.status AS first_status, l.status AS last_status, f.amount AS first_amount,
       l.amount AS last_amount,
       f.status IS DISTINCT FROM l.status AS status_changed,
       f.amount IS DISTINCT FROM l.amount AS amount_changed
FROM f JOIN l ON f.invoice_id = l.invoice_id
"""

# ------------------------------------------------------------------- profiles


def account_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values for every accounts column."""
    return column_profile(accounts(spark, data_dir))


def invoice_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values for every invoices column."""
    return column_profile(invoices(spark, data_dir))


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = [f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
             f"count(*) AS row_count, count(*) - count({c}) AS null_count, "
             f"count(DISTINCT {c}) AS distinct_count FROM {table}"
             for i, c in enumerate(columns)]
    return "\nUNION ALL\n".join(parts)


ACCOUNT_COLUMN_PROFILE_SQL = _profile_sql(
    "accounts", ["account_id", "account_name", "segment", "territory_id", "opened_at",
                 "credit_limit"])
INVOICE_COLUMN_PROFILE_SQL = _profile_sql("invoices", INVOICE_COLUMNS)

# --------------------------------------------------------------- null rates

NULL_RATE_COLUMNS = ["account_id", "channel", "status", "amount", "note"]


def null_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values (null, and NaN for amount) per column and issue month."""
    inv = invoices(spark, data_dir).where(F.col("issued_at").isNotNull())
    missing = {c: F.col(c).isNull() for c in NULL_RATE_COLUMNS}
    missing["amount"] = ~is_amount("amount")
    per_month = inv.groupBy(month_start("issued_at").alias("issue_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.when(m, F.lit(1))).alias(c) for c, m in missing.items()])
    long = per_month.select(
        "issue_month", "row_count",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing"))
                            for c in NULL_RATE_COLUMNS])).alias("__m"))
    return long.select("issue_month", F.col("__m.column_name").alias("column_name"),
                       "row_count", F.col("__m.missing").alias("missing"),
                       (F.col("__m.missing") / F.col("row_count")).alias("missing_share"))


NULL_RATE_BY_MONTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', issued_at) AS DATE) AS issue_month, count(*) AS row_count,
         count(*) FILTER (WHERE account_id IS NULL) AS account_id,
         count(*) FILTER (WHERE channel IS NULL) AS channel,
         count(*) FILTER (WHERE status IS NULL) AS status,
         count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS amount,
         count(*) FILTER (WHERE note IS NULL) AS note
  FROM invoices WHERE issued_at IS NOT NULL GROUP BY 1
)
SELECT issue_month, 'account_id' AS column_name, row_count, account_id AS missing,
       account_id / row_count AS missing_share FROM m
UNION ALL SELECT issue_month, 'channel', row_count, channel, channel / row_count FROM m
UNION ALL SELECT issue_month, 'status', row_count, status, status / row_count FROM m
UNION ALL SELECT issue_month, 'amount', row_count, amount, amount / row_count FROM m
UNION ALL SELECT issue_month, 'note', row_count, note, note / row_count FROM m
"""

# ------------------------------------------------------- segments and names


def segment_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw segment spellings with their cleaned value, whether it is known, and counts."""
    acc = accounts(spark, data_dir)
    counts = acc.groupBy(F.col("segment").alias("raw_segment")).agg(
        F.count(F.lit(1)).alias("row_count"))
    clean = clean_code("raw_segment")
    return counts.select(
        "raw_segment", clean.alias("clean_segment"),
        F.coalesce(clean.isin(*SEGMENTS), F.lit(False)).alias("is_known"), "row_count")


SEGMENT_VALUE_AUDIT_SQL = """
SELECT segment AS raw_segment, lower(trim(segment)) AS clean_segment,
       coalesce(lower(trim(segment)) IN ('enterprise', 'smb', 'public', 'consumer'), false) AS is_known,
       count(*) AS row_count
FROM accounts GROUP BY segment
"""


def name_keys(df: DataFrame, name_col: str, key_col: str = "name_key") -> DataFrame:
    """``df`` with ``key_col``: the name after NFC, white-space clean-up and case folding.

    ASCII-only names are keyed by JVM expressions (NFC changes nothing there
    and case folding is lower-casing; white space is what Python's
    ``str.split`` splits on, including the separators \\x1c to \\x1f); other
    names go through a vectorised Python helper.
    """
    name = F.col(name_col)
    is_ascii = ~name.rlike("[^\\x00-\\x7F]")
    plain = df.where(name.isNull() | is_ascii).withColumn(
        key_col, F.lower(F.trim(F.regexp_replace(name, "[\\s\\x1c-\\x1f]+", " "))))
    other = df.where(~is_ascii).withColumn(key_col, fold_name_udf(name))
    return plain.unionByName(other)


def account_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts whose names match after Unicode NFC, white-space
    clean-up and full case folding."""
    acc = accounts(spark, data_dir).select("account_id", "account_name")
    keyed = name_keys(acc, "account_name")
    return (keyed.groupBy("name_key")
                 .agg(F.count(F.lit(1)).alias("account_count"),
                      F.count_distinct("account_name").alias("raw_variants"),
                      F.min("account_id").alias("min_account_id"))
                 .where(F.col("account_count") >= 2))
