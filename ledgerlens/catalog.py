"""Named reports of the library, for the command line and for checks.

Each entry maps a report name to its job function ``(spark, data_dir) ->
DataFrame`` and, where one exists, an SQL statement over the same tables that
states the expected result independently of the Spark plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import (audits, documents, events, invoice_history, invoice_loads,
                              invoice_quality, invoice_reports, invoice_streams, invoice_trends, models, notes,
                              orders, receivables)


@dataclass(frozen=True)
class Report:
    job: Callable[[SparkSession, str], DataFrame]
    sql: str | None = None


REPORTS: dict[str, Report] = {
    # loads and streams
    "invoice_load_validate": Report(invoice_loads.invoice_load_validate,
                                    invoice_quality.INVOICE_LOAD_VALIDATE_SQL),
    "invoice_incremental_load": Report(invoice_loads.invoice_incremental_load,
                                       invoice_loads.INVOICE_INCREMENTAL_LOAD_SQL),
    "invoice_upsert_merge": Report(invoice_loads.invoice_upsert_merge,
                                   invoice_loads.INVOICE_UPSERT_MERGE_SQL),
    "invoice_stream_daily_totals": Report(invoice_streams.invoice_stream_daily_totals,
                                          invoice_streams.INVOICE_STREAM_DAILY_TOTALS_SQL),
    "invoice_stream_dedup": Report(invoice_streams.invoice_stream_dedup,
                                   invoice_streams.INVOICE_STREAM_DEDUP_SQL),
    "full_report_run": Report(invoice_loads.full_report_run),
    # data quality
    "invoice_key_audit": Report(invoice_quality.invoice_key_audit,
                                invoice_quality.INVOICE_KEY_AUDIT_SQL),
    "invoice_exact_duplicates": Report(invoice_quality.invoice_exact_duplicates,
                                       invoice_quality.INVOICE_EXACT_DUPLICATES_SQL),
    "invoice_current_state": Report(invoice_quality.invoice_current_state,
                                    invoice_quality.INVOICE_CURRENT_STATE_SQL),
    "invoice_resend_changes": Report(invoice_quality.invoice_resend_changes,
                                     invoice_quality.INVOICE_RESEND_CHANGES_SQL),
    "account_column_profile": Report(invoice_quality.account_column_profile,
                                     invoice_quality.ACCOUNT_COLUMN_PROFILE_SQL),
    "invoice_column_profile": Report(invoice_quality.invoice_column_profile,
                                     invoice_quality.INVOICE_COLUMN_PROFILE_SQL),
    "null_rate_by_month": Report(invoice_quality.null_rate_by_month,
                                 invoice_quality.NULL_RATE_BY_MONTH_SQL),
    "segment_value_audit": Report(invoice_quality.segment_value_audit,
                                  invoice_quality.SEGMENT_VALUE_AUDIT_SQL),
    "account_name_duplicates": Report(invoice_quality.account_name_duplicates),
    "note_word_counts": Report(notes.note_word_counts),
    # invoice histories
    "invoice_status_periods": Report(invoice_history.invoice_status_periods, invoice_history.INVOICE_STATUS_PERIODS_SQL),
    "payment_survival_curve": Report(invoice_history.payment_survival_curve, invoice_history.PAYMENT_SURVIVAL_CURVE_SQL),
    "credit_note_matching": Report(invoice_history.credit_note_matching),
    "account_revenue_bridge": Report(invoice_history.account_revenue_bridge, invoice_history.ACCOUNT_REVENUE_BRIDGE_SQL),
    # grouped reports
    "invoice_summary_by_segment_month": Report(
        invoice_reports.invoice_summary_by_segment_month,
        invoice_reports.INVOICE_SUMMARY_BY_SEGMENT_MONTH_SQL),
    "account_invoice_totals": Report(invoice_reports.account_invoice_totals,
                                     invoice_reports.ACCOUNT_INVOICE_TOTALS_SQL),
    "invoice_rollup": Report(invoice_reports.invoice_rollup, invoice_reports.INVOICE_ROLLUP_SQL),
    "channel_status_cube": Report(invoice_reports.channel_status_cube,
                                  invoice_reports.CHANNEL_STATUS_CUBE_SQL),
    "status_channel_crosstab": Report(invoice_reports.status_channel_crosstab,
                                      invoice_reports.STATUS_CHANNEL_CROSSTAB_SQL),
    "segment_channel_crosstab": Report(invoice_reports.segment_channel_crosstab,
                                       invoice_reports.SEGMENT_CHANNEL_CROSSTAB_SQL),
    "invoice_amount_distribution": Report(invoice_reports.invoice_amount_distribution,
                                          invoice_reports.INVOICE_AMOUNT_DISTRIBUTION_SQL),
    "invoice_amount_quantiles_approx": Report(invoice_reports.invoice_amount_quantiles_approx),
    "invoice_amount_histogram": Report(invoice_reports.invoice_amount_histogram,
                                       invoice_reports.INVOICE_AMOUNT_HISTOGRAM_SQL),
    "amount_outliers_iqr": Report(invoice_reports.amount_outliers_iqr,
                                  invoice_reports.AMOUNT_OUTLIERS_IQR_SQL),
    "amount_delay_correlation": Report(invoice_reports.amount_delay_correlation,
                                       invoice_reports.AMOUNT_DELAY_CORRELATION_SQL),
    "top_accounts_per_region": Report(invoice_reports.top_accounts_per_region,
                                      invoice_reports.TOP_ACCOUNTS_PER_REGION_SQL),
    "top_accounts_per_month": Report(invoice_reports.top_accounts_per_month,
                                     invoice_reports.TOP_ACCOUNTS_PER_MONTH_SQL),
    "account_pareto": Report(invoice_reports.account_pareto, invoice_reports.ACCOUNT_PARETO_SQL),
    "territory_account_coverage": Report(invoice_reports.territory_account_coverage,
                                         invoice_reports.TERRITORY_ACCOUNT_COVERAGE_SQL),
    "credit_limit_exposure": Report(invoice_reports.credit_limit_exposure,
                                    invoice_reports.CREDIT_LIMIT_EXPOSURE_SQL),
    "heavy_hitter_accounts_approx": Report(invoice_reports.heavy_hitter_accounts_approx),
    "distinct_accounts_approx": Report(invoice_reports.distinct_accounts_approx),
    "invoice_stratified_sample": Report(invoice_reports.invoice_stratified_sample),
    # time series
    "monthly_amount_trend": Report(invoice_trends.monthly_amount_trend,
                                   invoice_trends.MONTHLY_AMOUNT_TREND_SQL),
    "channel_month_trend": Report(invoice_trends.channel_month_trend,
                                  invoice_trends.CHANNEL_MONTH_TREND_SQL),
    "daily_rolling_7day": Report(invoice_trends.daily_rolling_7day,
                                 invoice_trends.DAILY_ROLLING_7DAY_SQL),
    "year_over_year_month": Report(invoice_trends.year_over_year_month,
                                   invoice_trends.YEAR_OVER_YEAR_MONTH_SQL),
    "status_share_by_month": Report(invoice_trends.status_share_by_month,
                                    invoice_trends.STATUS_SHARE_BY_MONTH_SQL),
    "month_channel_amount_pivot": Report(invoice_trends.month_channel_amount_pivot,
                                         invoice_trends.MONTH_CHANNEL_AMOUNT_PIVOT_SQL),
    "late_arrival_report": Report(invoice_trends.late_arrival_report,
                                  invoice_trends.LATE_ARRIVAL_REPORT_SQL),
    "load_delay_histogram": Report(invoice_trends.load_delay_histogram,
                                   invoice_trends.LOAD_DELAY_HISTOGRAM_SQL),
    "account_cohort_activity": Report(invoice_trends.account_cohort_activity,
                                      invoice_trends.ACCOUNT_COHORT_ACTIVITY_SQL),
    "channel_empty_days": Report(invoice_trends.channel_empty_days,
                                 invoice_trends.CHANNEL_EMPTY_DAYS_SQL),
    "monthly_trend_linear_fit": Report(invoice_trends.monthly_trend_linear_fit,
                                       invoice_trends.MONTHLY_TREND_LINEAR_FIT_SQL),
    "monthly_amount_forecast": Report(invoice_trends.monthly_amount_forecast),
    "invoice_daily_summary": Report(invoice_trends.invoice_daily_summary,
                                    invoice_trends.INVOICE_DAILY_SUMMARY_SQL),
    # receivables
    "invoice_aging_buckets": Report(receivables.invoice_aging_buckets,
                                    receivables.INVOICE_AGING_BUCKETS_SQL),
    "dispute_rate_by_segment_month": Report(receivables.dispute_rate_by_segment_month,
                                            receivables.DISPUTE_RATE_BY_SEGMENT_MONTH_SQL),
    "credit_note_offsets": Report(receivables.credit_note_offsets,
                                  receivables.CREDIT_NOTE_OFFSETS_SQL),
    "account_dormancy": Report(receivables.account_dormancy, receivables.ACCOUNT_DORMANCY_SQL),
    "channel_mix_shift": Report(receivables.channel_mix_shift, receivables.CHANNEL_MIX_SHIFT_SQL),
    # audits
    "account_rfm_scores": Report(audits.account_rfm_scores, audits.ACCOUNT_RFM_SCORES_SQL),
    "load_volume_anomalies": Report(audits.load_volume_anomalies, audits.LOAD_VOLUME_ANOMALIES_SQL),
    "payment_delay_by_segment": Report(audits.payment_delay_by_segment, audits.PAYMENT_DELAY_BY_SEGMENT_SQL),
    "possible_double_billing": Report(audits.possible_double_billing, audits.POSSIBLE_DOUBLE_BILLING_SQL),
    "month_close_restatement": Report(audits.month_close_restatement, audits.MONTH_CLOSE_RESTATEMENT_SQL),
    "receivables_rollforward": Report(audits.receivables_rollforward, audits.RECEIVABLES_ROLLFORWARD_SQL),
    "parts_ordered_together": Report(audits.parts_ordered_together, audits.PARTS_ORDERED_TOGETHER_SQL),
    # models
    "account_behavior_clusters": Report(models.account_behavior_clusters),
    "invoice_dispute_classifier": Report(models.invoice_dispute_classifier),
    # orders, events, documents
    "order_value_by_region_month": Report(orders.order_value_by_region_month,
                                          orders.ORDER_VALUE_BY_REGION_MONTH_SQL),
    "lineitem_pricing_summary": Report(orders.lineitem_pricing_summary,
                                       orders.LINEITEM_PRICING_SUMMARY_SQL),
    "order_ship_lead_time": Report(orders.order_ship_lead_time, orders.ORDER_SHIP_LEAD_TIME_SQL),
    "top_customers_per_nation": Report(orders.top_customers_per_nation,
                                       orders.TOP_CUSTOMERS_PER_NATION_SQL),
    "orders_without_lines": Report(orders.orders_without_lines, orders.ORDERS_WITHOUT_LINES_SQL),
    "event_sessions": Report(events.event_sessions, events.EVENT_SESSIONS_SQL),
    "event_type_daily": Report(events.event_type_daily, events.EVENT_TYPE_DAILY_SQL),
    "event_signup_purchase_funnel": Report(events.event_signup_purchase_funnel,
                                           events.EVENT_SIGNUP_PURCHASE_FUNNEL_SQL),
    "event_props_value_stats": Report(events.event_props_value_stats,
                                      events.EVENT_PROPS_VALUE_STATS_SQL),
    "document_language_profile": Report(documents.document_language_profile,
                                        documents.DOCUMENT_LANGUAGE_PROFILE_SQL),
    "conversation_turn_stats": Report(documents.conversation_turn_stats,
                                      documents.CONVERSATION_TURN_STATS_SQL),
}
