"""Invoice reports: grouped summaries, subtotals, cross-tabs, distributions,
histograms, rankings and coverage.

Scale notes. One account holds a large share of all invoice rows, so reports
that need account attributes first aggregate invoices by account (map-side
combined: at most one row per account per map task crosses the network) and
join the far smaller per-account result. Subtotals and cross-tabs likewise
aggregate to the finest grouping before ``rollup``/``cube`` expand it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import delay_micros, MICROS_PER_HOUR, month_label, month_start
from ledgerlens.functions.money import cents, count_amounts, is_amount, sum_cents
from ledgerlens.functions.strings import clean_code
from ledgerlens.operators.joins import join_on_keys
from ledgerlens.operators.ordered import ranked_running_sum, top_n_per_group
from ledgerlens.operators.quantiles import exact_quantiles, with_exact_quantiles
from ledgerlens.plans.common import CHANNELS, accounts, invoice_rows, invoices, territories
from ledgerlens.plans.invoice_quality import current_invoices


def _per_account(inv: DataFrame, *extra_keys) -> DataFrame:
    """Invoice rows, counted amounts and cents per account (and extra keys)."""
    return inv.groupBy("account_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("rows"),
        count_amounts("amount").alias("amount_rows"),
        sum_cents("amount").alias("cents"))


# ------------------------------------------------------------ grouped summary


def invoice_summary_by_segment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, counted amounts, cents and distinct accounts per segment (as stored)
    and issue month; unmatched or null accounts and null segments form the
    null segment."""
    inv = invoices(spark, data_dir)
    acc = accounts(spark, data_dir).select("account_id", "segment")
    per = _per_account(inv, month_label("issued_at").alias("issue_month"))
    joined = per.join(acc, "account_id", "left")
    return joined.groupBy("segment", "issue_month").agg(
        F.sum("rows").alias("row_count"),
        F.sum("amount_rows").alias("amount_count"),
        F.sum("cents").alias("amount_cents"),
        F.count("account_id").alias("account_count"))


INVOICE_SUMMARY_BY_SEGMENT_MONTH_SQL = """
SELECT a.segment, strftime(i.issued_at, '%Y-%m') AS issue_month, count(*) AS row_count,
       count(*) FILTER (WHERE i.amount IS NOT NULL AND NOT isnan(i.amount)) AS amount_count,
       CAST(sum(CASE WHEN NOT isnan(i.amount) THEN CAST(round(i.amount * 100) AS BIGINT) END) AS BIGINT) AS amount_cents,
       count(DISTINCT i.account_id) AS account_count
FROM invoices i LEFT JOIN accounts a ON i.account_id = a.account_id
GROUP BY 1, 2
"""


def account_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: invoice rows, cents and first and last issue time (0 / null
    for accounts without invoices)."""
    inv = invoices(spark, data_dir).where(F.col("account_id").isNotNull())
    per = inv.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("invoice_rows"), sum_cents("amount").alias("amount_cents"),
        F.min("issued_at").alias("first_issued_at"), F.max("issued_at").alias("last_issued_at"))
    acc = accounts(spark, data_dir).select("account_id", "segment")
    return acc.join(per, "account_id", "left").select(
        "account_id", "segment",
        F.coalesce("invoice_rows", F.lit(0)).cast("bigint").alias("invoice_rows"),
        F.coalesce("amount_cents", F.lit(0)).cast("bigint").alias("amount_cents"),
        "first_issued_at", "last_issued_at")


ACCOUNT_INVOICE_TOTALS_SQL = """
SELECT a.account_id, a.segment, count(i.account_id) AS invoice_rows,
       coalesce(CAST(sum(CASE WHEN NOT isnan(i.amount) THEN CAST(round(i.amount * 100) AS BIGINT) END) AS BIGINT), 0) AS amount_cents,
       min(i.issued_at) AS first_issued_at, max(i.issued_at) AS last_issued_at
FROM accounts a LEFT JOIN invoices i ON i.account_id = a.account_id
GROUP BY a.account_id, a.segment
"""

# ------------------------------------------------------------------ subtotals


def invoice_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and cents by region, country and channel with country, region and
    grand-total subtotal rows; ``level`` counts the rolled-up columns."""
    inv = invoices(spark, data_dir)
    per = _per_account(inv, "channel")
    acc = accounts(spark, data_dir).select("account_id", "territory_id")
    ter = territories(spark, data_dir).select("territory_id", "region_name", "country_name")
    placed = per.join(acc, "account_id", "left").join(ter, "territory_id", "left")
    finest = placed.groupBy("region_name", "country_name", "channel").agg(
        F.sum("rows").alias("rows"), F.sum("cents").alias("cents"))
    return finest.rollup("region_name", "country_name", "channel").agg(
        (F.grouping("region_name") + F.grouping("country_name") + F.grouping("channel"))
        .cast("int").alias("level"),
        F.sum("rows").cast("bigint").alias("row_count"),
        F.sum("cents").cast("bigint").alias("amount_cents")
    ).select("level", "region_name", "country_name", "channel", "row_count", "amount_cents")


INVOICE_ROLLUP_SQL = """
SELECT CAST(grouping(t.region_name) + grouping(t.country_name) + grouping(i.channel) AS INTEGER) AS level,
       t.region_name, t.country_name, i.channel, count(*) AS row_count,
       CAST(sum(CASE WHEN NOT isnan(i.amount) THEN CAST(round(i.amount * 100) AS BIGINT) END) AS BIGINT) AS amount_cents
FROM invoices i
LEFT JOIN accounts a ON i.account_id = a.account_id
LEFT JOIN territories t ON a.territory_id = t.territory_id
GROUP BY ROLLUP (t.region_name, t.country_name, i.channel)
"""


def channel_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and cents for every (channel, status), each dimension also totalled;
    ``grouping`` is 0 for both grouped, 1 status totalled, 2 channel totalled,
    3 the grand total."""
    finest = invoices(spark, data_dir).groupBy("channel", "status").agg(
        F.count(F.lit(1)).alias("rows"), sum_cents("amount").alias("cents"))
    return finest.cube("channel", "status").agg(
        F.grouping_id().cast("int").alias("grouping"),
        F.sum("rows").cast("bigint").alias("row_count"),
        F.sum("cents").cast("bigint").alias("amount_cents")
    ).select("grouping", "channel", "status", "row_count", "amount_cents")


CHANNEL_STATUS_CUBE_SQL = """
SELECT CAST(grouping(channel, status) AS INTEGER) AS "grouping", channel, status, count(*) AS row_count,
       CAST(sum(CASE WHEN NOT isnan(amount) THEN CAST(round(amount * 100) AS BIGINT) END) AS BIGINT) AS amount_cents
FROM invoices GROUP BY CUBE (channel, status)
"""

# ------------------------------------------------------------------ cross-tabs


def _channel_counts(prefix_other: str) -> list:
    return ([F.sum(F.when(F.col("channel") == c, F.col("rows")).otherwise(0)).cast("bigint").alias(c)
             for c in CHANNELS]
            + [F.sum(F.when(F.col("channel").isin(*CHANNELS), 0).otherwise(F.col("rows")))
               .cast("bigint").alias(prefix_other)])


def status_channel_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows per status (as stored), one column per listed channel, plus other."""
    finest = invoices(spark, data_dir).groupBy("status", "channel").agg(
        F.count(F.lit(1)).alias("rows"))
    return finest.groupBy("status").agg(*_channel_counts("other"))


STATUS_CHANNEL_CROSSTAB_SQL = """
SELECT status,
       count(*) FILTER (WHERE channel = 'web') AS web,
       count(*) FILTER (WHERE channel = 'store') AS store,
       count(*) FILTER (WHERE channel = 'phone') AS phone,
       count(*) FILTER (WHERE channel = 'partner') AS partner,
       count(*) FILTER (WHERE channel IS NULL OR channel NOT IN ('web', 'store', 'phone', 'partner')) AS other
FROM invoices GROUP BY status
"""


def segment_channel_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows by cleaned account segment ('unknown' when missing), one
    column per listed channel, plus other_channel."""
    per = invoices(spark, data_dir).groupBy("account_id", "channel").agg(
        F.count(F.lit(1)).alias("rows"))
    acc = accounts(spark, data_dir).select("account_id", "segment")
    placed = per.join(acc, "account_id", "left").withColumn(
        "segment", F.coalesce(clean_code("segment"), F.lit("unknown")))
    return placed.groupBy("segment").agg(*_channel_counts("other_channel"))


SEGMENT_CHANNEL_CROSSTAB_SQL = """
SELECT coalesce(lower(trim(a.segment)), 'unknown') AS segment,
       count(*) FILTER (WHERE i.channel = 'web') AS web,
       count(*) FILTER (WHERE i.channel = 'store') AS store,
       count(*) FILTER (WHERE i.channel = 'phone') AS phone,
       count(*) FILTER (WHERE i.channel = 'partner') AS partner,
       count(*) FILTER (WHERE i.channel IS NULL OR i.channel NOT IN ('web', 'store', 'phone', 'partner')) AS other_channel
FROM invoices i LEFT JOIN accounts a ON i.account_id = a.account_id
GROUP BY 1
"""

# ------------------------------------------------------------- distributions

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def invoice_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: count, mean, sample standard deviation, extremes and exact
    interpolated quantiles of amounts that are neither null nor NaN."""
    inv = invoices(spark, data_dir).select("channel", "amount")
    ok = F.when(is_amount("amount"), F.col("amount"))
    stats = inv.groupBy("channel").agg(
        count_amounts("amount").alias("n"), F.avg(ok).alias("mean"),
        F.stddev_samp(ok).alias("stddev"), F.min(ok).alias("min_amount"),
        F.max(ok).alias("max_amount"))
    out = with_exact_quantiles(stats, inv, ["channel"], "amount", QUARTILES)
    return out.select("channel", "n", "mean", "stddev", "min_amount", "p25", "p50", "p75", "p90",
                      "max_amount")


INVOICE_AMOUNT_DISTRIBUTION_SQL = """
SELECT channel,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT isnan(amount)) AS n,
       avg(amount) FILTER (WHERE NOT isnan(amount)) AS mean,
       stddev_samp(amount) FILTER (WHERE NOT isnan(amount)) AS stddev,
       min(amount) FILTER (WHERE NOT isnan(amount)) AS min_amount,
       quantile_cont(amount, 0.25) FILTER (WHERE NOT isnan(amount)) AS p25,
       quantile_cont(amount, 0.5) FILTER (WHERE NOT isnan(amount)) AS p50,
       quantile_cont(amount, 0.75) FILTER (WHERE NOT isnan(amount)) AS p75,
       quantile_cont(amount, 0.9) FILTER (WHERE NOT isnan(amount)) AS p90,
       max(amount) FILTER (WHERE NOT isnan(amount)) AS max_amount
FROM invoices GROUP BY channel
"""


def invoice_amount_quantiles_approx(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Per channel: exact count and approximate median, 90th and 99th percentile.

    ``percentile_approx`` keeps a mergeable summary per group (partial
    aggregation, bounded memory) with rank error about 1/accuracy.
    """
    inv = invoices(spark, data_dir)
    ok = F.when(is_amount("amount"), F.col("amount"))
    out = inv.groupBy("channel").agg(
        count_amounts("amount").alias("n"),
        F.percentile_approx(ok, [0.5, 0.9, 0.99], accuracy).alias("__q"))
    return out.select("channel", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                      F.col("__q")[2].alias("p99"))


def invoice_amount_histogram(spark: SparkSession, data_dir: str, low: float = 0.0,
                             high: float = 10000.0, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins on [low, high), with an underflow bin 0,
    an overflow bin bins + 1 and a null bin for null or NaN amounts."""
    width = (high - low) / bins
    amount = F.col("amount")
    bin_of = (F.when(~is_amount(amount), F.lit(None))
               .when(amount < low, F.lit(0))
               .when(amount >= high, F.lit(bins + 1))
               .otherwise(F.floor((amount - low) / width).cast("int") + 1)).cast("int")
    counts = invoices(spark, data_dir).groupBy(bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("row_count"))
    edges = (spark.range(0, bins + 2).select(F.col("id").cast("int").alias("bin"))
             .unionByName(spark.createDataFrame([(None,)], "bin int")))
    edges = edges.select(
        "bin",
        F.when((F.col("bin") >= 1), F.lit(low) + (F.col("bin") - 1) * width).cast("double")
        .alias("lower"),
        F.when((F.col("bin") <= bins), F.lit(low) + F.col("bin") * width).cast("double")
        .alias("upper"))
    return join_on_keys(edges, counts, ["bin"], "left").select(
        "bin", "lower", "upper", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


INVOICE_AMOUNT_HISTOGRAM_SQL = """
WITH b AS (
  SELECT CAST(CASE WHEN amount IS NULL OR isnan(amount) THEN NULL
                   WHEN amount < 0 THEN 0 WHEN amount >= 10000 THEN 21
                   ELSE CAST(floor(amount / 500) AS INTEGER) + 1 END AS INTEGER) AS bin
  FROM invoices
), bins AS (
  SELECT CAST(range AS INTEGER) AS bin FROM range(0, 22) UNION ALL SELECT NULL
)
SELECT bins.bin,
       CASE WHEN bins.bin >= 1 THEN CAST((bins.bin - 1) * 500 AS DOUBLE) END AS lower,
       CASE WHEN bins.bin <= 20 THEN CAST(bins.bin * 500 AS DOUBLE) END AS upper,
       count(b.bin) + CASE WHEN bins.bin IS NULL THEN (SELECT count(*) FROM b WHERE bin IS NULL) ELSE 0 END AS row_count
FROM bins LEFT JOIN b ON bins.bin = b.bin
GROUP BY bins.bin
"""


def amount_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows whose amount lies strictly outside its channel's
    interquartile fences (q1 − 1.5·IQR, q3 + 1.5·IQR)."""
    inv = invoices(spark, data_dir).select("invoice_id", "loaded_at", "channel", "amount")
    q = exact_quantiles(inv, ["channel"], "amount", {"q1": 0.25, "q3": 0.75})
    fences = q.select("channel",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("__low"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("__high"))
    rows = join_on_keys(inv.where(is_amount("amount")), fences, ["channel"], "inner")
    side = (F.when(F.col("amount") < F.col("__low"), F.lit("low"))
             .when(F.col("amount") > F.col("__high"), F.lit("high")))
    return (rows.withColumn("side", side).where(F.col("side").isNotNull())
                .select("invoice_id", "loaded_at", "channel", "amount", "side"))


AMOUNT_OUTLIERS_IQR_SQL = """
WITH q AS (
  SELECT channel, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
  FROM invoices WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY channel
)
SELECT i.invoice_id, i.loaded_at, i.channel, i.amount,
       CASE WHEN i.amount < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM invoices i JOIN q ON i.channel IS NOT DISTINCT FROM q.channel
WHERE i.amount IS NOT NULL AND NOT isnan(i.amount)
  AND (i.amount < q.q1 - 1.5 * (q.q3 - q.q1) OR i.amount > q.q3 + 1.5 * (q.q3 - q.q1))
"""


def amount_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of amount and load delay (hours) per channel."""
    inv = invoices(spark, data_dir).where(F.col("issued_at").isNotNull() & is_amount("amount"))
    hours = delay_micros("issued_at", "loaded_at") / MICROS_PER_HOUR
    rows = inv.select("channel", "amount", hours.alias("delay_hours"))
    out = rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.corr("amount", "delay_hours").alias("__r"),
        F.var_pop("amount").alias("__va"), F.var_pop("delay_hours").alias("__vd"))
    return out.select("channel", "n", F.when((F.col("n") >= 2) & (F.col("__va") > 0)
                                             & (F.col("__vd") > 0), F.col("__r"))
                      .alias("correlation"))


AMOUNT_DELAY_CORRELATION_SQL = """
SELECT channel, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(amount) > 0
                 AND var_pop(epoch_us(loaded_at) - epoch_us(issued_at)) > 0
            THEN corr(amount, (epoch_us(loaded_at) - epoch_us(issued_at)) / 3600000000.0) END AS correlation
FROM invoices
WHERE issued_at IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
GROUP BY channel
"""

# ------------------------------------------------------------------- rankings


def top_accounts_per_region(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` accounts with the largest invoiced cents in each region
    (null region for accounts without a known territory or region)."""
    inv = invoices(spark, data_dir).where(F.col("account_id").isNotNull())
    per = inv.groupBy("account_id").agg(F.count(F.lit(1)).alias("invoice_rows"),
                                        sum_cents("amount").alias("total_cents"))
    per = per.where(F.col("total_cents").isNotNull())
    acc = accounts(spark, data_dir).select("account_id", "account_name", "territory_id")
    ter = territories(spark, data_dir).select("territory_id", "region_name")
    placed = per.join(acc, "account_id", "inner").join(ter, "territory_id", "left")
    top = top_n_per_group(placed, ["region_name"],
                          [F.col("total_cents").desc(), F.col("account_id").asc()], n)
    return top.select("region_name", F.col("rank").cast("int"), "account_id", "account_name",
                      "total_cents", "invoice_rows")


TOP_ACCOUNTS_PER_REGION_SQL = """
WITH per AS (
  SELECT account_id, count(*) AS invoice_rows,
         CAST(sum(CASE WHEN NOT isnan(amount) THEN CAST(round(amount * 100) AS BIGINT) END) AS BIGINT) AS total_cents
  FROM invoices WHERE account_id IS NOT NULL GROUP BY account_id
), placed AS (
  SELECT t.region_name, per.account_id, a.account_name, per.total_cents, per.invoice_rows,
         row_number() OVER (PARTITION BY t.region_name ORDER BY per.total_cents DESC, per.account_id ASC) AS rn
  FROM per JOIN accounts a ON per.account_id = a.account_id
  LEFT JOIN territories t ON a.territory_id = t.territory_id
  WHERE per.total_cents IS NOT NULL
)
SELECT region_name, CAST(rn AS INTEGER) AS rank, account_id, account_name, total_cents, invoice_rows
FROM placed WHERE rn <= 5
"""


def top_accounts_per_month(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the largest invoiced cents in each issue month."""
    inv = invoices(spark, data_dir).where(F.col("issued_at").isNotNull()
                                          & F.col("account_id").isNotNull())
    per = inv.groupBy(month_start("issued_at").alias("issue_month"), "account_id").agg(
        F.coalesce(sum_cents("amount"), F.lit(0)).cast("bigint").alias("amount_cents"))
    top = top_n_per_group(per, ["issue_month"],
                          [F.col("amount_cents").desc(), F.col("account_id").asc()], n)
    return top.select("issue_month", F.col("rank").cast("int"), "account_id", "amount_cents")


TOP_ACCOUNTS_PER_MONTH_SQL = """
WITH per AS (
  SELECT CAST(date_trunc('month', issued_at) AS DATE) AS issue_month, account_id,
         coalesce(CAST(sum(CASE WHEN NOT isnan(amount) THEN CAST(round(amount * 100) AS BIGINT) END) AS BIGINT), 0) AS amount_cents
  FROM invoices WHERE issued_at IS NOT NULL AND account_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY issue_month ORDER BY amount_cents DESC, account_id) AS rn FROM per
)
SELECT issue_month, CAST(rn AS INTEGER) AS rank, account_id, amount_cents FROM r WHERE rn <= 10
"""


def account_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by positive invoiced cents with cumulative share, marking
    those that make up the first 80%. The global rank and running sum use a
    distributed prefix sum, not a single-task window."""
    inv = invoices(spark, data_dir).where(F.col("account_id").isNotNull()
                                          & is_amount("amount") & (F.col("amount") > 0))
    per = (inv.groupBy("account_id").agg(F.sum(cents("amount")).alias("amount_cents"))
              .where(F.col("amount_cents") > 0))
    ranked = ranked_running_sum(per, [F.col("amount_cents").desc(), F.col("account_id").asc()],
                                "amount_cents", rank_col="rank", running_col="__run",
                                total_col="__total")
    return ranked.select(
        "account_id", F.col("rank").cast("bigint"), "amount_cents",
        (F.col("__run") / F.col("__total")).alias("cumulative_share"),
        (((F.col("__run") - F.col("amount_cents")) / F.col("__total")) < 0.8).alias("in_top_80"))


ACCOUNT_PARETO_SQL = """
WITH per AS (
  SELECT account_id, CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS BIGINT) AS amount_cents
  FROM invoices WHERE account_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0
  GROUP BY account_id HAVING sum(CAST(round(amount * 100) AS BIGINT)) > 0
), r AS (
  SELECT *, row_number() OVER (ORDER BY amount_cents DESC, account_id) AS rank,
         sum(amount_cents) OVER (ORDER BY amount_cents DESC, account_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(amount_cents) OVER () AS total
  FROM per
)
SELECT account_id, CAST(rank AS BIGINT) AS rank, amount_cents, run / total AS cumulative_share,
       (run - amount_cents) / total < 0.8 AS in_top_80
FROM r
"""

# ------------------------------------------------------------------ coverage


def territory_account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per territory: its accounts, how many were invoiced and their invoice
    rows; accounts with a null or unknown territory form one extra row."""
    inv_rows = (invoices(spark, data_dir).where(F.col("account_id").isNotNull())
                .groupBy("account_id").agg(F.count(F.lit(1)).alias("rows")))
    acc = accounts(spark, data_dir).select("account_id", "territory_id")
    ter = territories(spark, data_dir).select("territory_id", "country_code")
    known = ter.select(F.col("territory_id").alias("__tid"))
    placed = (acc.join(inv_rows, "account_id", "left")
                 .join(known, F.col("territory_id") == F.col("__tid"), "left")
                 .select(F.col("__tid").alias("territory_id"), "rows"))
    per = placed.groupBy("territory_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(F.col("rows") > 0, F.lit(1))).alias("invoiced_accounts"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("invoice_rows"))
    listed = ter.join(per, "territory_id", "left")
    unknown = per.where(F.col("territory_id").isNull()).withColumn("country_code", F.lit(None)
                                                                   .cast("string"))
    cols = ["territory_id", "country_code",
            F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
            F.coalesce("invoiced_accounts", F.lit(0)).cast("bigint").alias("invoiced_accounts"),
            F.coalesce("invoice_rows", F.lit(0)).cast("bigint").alias("invoice_rows")]
    return listed.select(*cols).unionByName(unknown.select(*cols))


TERRITORY_ACCOUNT_COVERAGE_SQL = """
WITH inv AS (SELECT account_id, count(*) AS rows FROM invoices WHERE account_id IS NOT NULL GROUP BY 1),
placed AS (
  SELECT t.territory_id, inv.rows
  FROM accounts a LEFT JOIN inv ON a.account_id = inv.account_id
  LEFT JOIN territories t ON a.territory_id = t.territory_id
), per AS (
  SELECT territory_id, count(*) AS accounts, count(*) FILTER (WHERE rows > 0) AS invoiced_accounts,
         coalesce(CAST(sum(rows) AS BIGINT), 0) AS invoice_rows
  FROM placed GROUP BY 1
)
SELECT t.territory_id, t.country_code, coalesce(per.accounts, 0) AS accounts,
       coalesce(per.invoiced_accounts, 0) AS invoiced_accounts, coalesce(per.invoice_rows, 0) AS invoice_rows
FROM territories t LEFT JOIN per ON t.territory_id = per.territory_id
UNION ALL
SELECT NULL, NULL, accounts, invoiced_accounts, invoice_rows FROM per WHERE territory_id IS NULL
"""


def credit_limit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose open and disputed current invoices exceed their credit limit."""
    current = current_invoices(invoice_rows(spark, data_dir))
    counting = current.where(F.col("status").isin("open", "disputed") & is_amount("amount"))
    per = counting.groupBy("account_id").agg(F.sum(cents("amount")).alias("exposure_cents"),
                                             F.count(F.lit(1)).alias("open_invoices"))
    acc = (accounts(spark, data_dir).where(F.col("credit_limit").isNotNull())
           .select("account_id", cents("credit_limit").alias("limit_cents")))
    return (acc.join(per, "account_id", "inner")
               .where(F.col("exposure_cents") > F.col("limit_cents"))
               .select("account_id", "limit_cents", "exposure_cents", "open_invoices"))


CREDIT_LIMIT_EXPOSURE_SQL = """
WITH d AS (SELECT DISTINCT * FROM invoices),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC NULLS LAST,
            CASE WHEN isnan(amount) THEN NULL ELSE amount END DESC NULLS LAST,
            status DESC NULLS LAST, channel DESC NULLS LAST, note DESC NULLS LAST,
            account_id DESC NULLS LAST, issued_at DESC NULLS LAST, isnan(amount) DESC NULLS LAST) AS rn
  FROM d
), per AS (
  SELECT account_id, CAST(sum(CAST(round(amount * 100) AS BIGINT)) AS BIGINT) AS exposure_cents,
         count(*) AS open_invoices
  FROM ranked WHERE rn = 1 AND status IN ('open', 'disputed') AND amount IS NOT NULL AND NOT isnan(amount)
  GROUP BY account_id
)
SELECT a.account_id, CAST(round(a.credit_limit * 100) AS BIGINT) AS limit_cents, per.exposure_cents,
       per.open_invoices
FROM accounts a JOIN per ON a.account_id = per.account_id
WHERE a.credit_limit IS NOT NULL AND per.exposure_cents > CAST(round(a.credit_limit * 100) AS BIGINT)
"""


def heavy_hitter_accounts_approx(spark: SparkSession, data_dir: str,
                                 share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``share`` of all invoice rows with a known account.

    Counting per account is map-side combined, so the shuffle carries at most
    one row per account per map task; the total is a scalar subquery. The
    reported counts are exact, which is within any approximation bound.
    """
    inv = invoices(spark, data_dir).where(F.col("account_id").isNotNull())
    per = inv.groupBy("account_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = inv.agg(F.count(F.lit(1))).scalar()
    return per.where(F.col("est_rows") >= F.lit(share) * total)


def distinct_accounts_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Per issue month: exact rows and an HLL estimate of distinct accounts.

    The sketch is mergeable (partial aggregation, fixed memory per group); for
    small counts it keeps exact coupon lists, so counts below a few hundred are
    exact.
    """
    inv = invoices(spark, data_dir).where(F.col("issued_at").isNotNull()
                                          & F.col("account_id").isNotNull())
    out = inv.groupBy(month_start("issued_at").alias("issue_month")).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.hll_sketch_agg("account_id", lg_config_k).alias("__sketch"))
    return out.select("issue_month", "exact_rows",
                      F.hll_sketch_estimate("__sketch").cast("bigint").alias("approx_accounts"))


def invoice_stratified_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                              seed: int = 17) -> DataFrame:
    """Bernoulli sample: every row kept independently with ``fraction``, the same
    for every channel.

    A row is kept by a hash of its place in its file, so a fixed seed gives the
    same sample however the files are split into tasks.
    """
    inv = invoices(spark, data_dir)
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return inv.where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000)).select(*inv.columns)
