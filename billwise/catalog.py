"""The catalogue of jobs: name, job function and, where one states the result, reference SQL.

Used by the command line (``python -m billwise``) and by the tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from billwise.plans import billing, catalogue_files, checks, customers, dashboard, deliveries, layers, lifecycle, loads, reports, sampling
from billwise.streaming import feeds, monitor

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "dashboard_mart": dashboard.dashboard_mart,
    "dashboard_compact": dashboard.dashboard_compact,
    "dashboard_from_raw": dashboard.dashboard_from_raw,
    "rate_usage": billing.rate_usage,
    "price_charges": billing.price_charges,
    "charge_counter": billing.charge_counter,
    "billed_minutes": billing.billed_minutes,
    "sms_segments": billing.sms_segments,
    "sms_segment_audit": billing.sms_segment_audit,
    "load_gate": checks.load_gate,
    "dashboard_from_raw_layer": dashboard.dashboard_from_snapshots,
    "normalize_usage": billing.normalize_usage,
    "eligible_subscriptions": billing.eligible_subscriptions,
    "product_rates": billing.product_rates,
    "product_groups": billing.product_groups,
    "recurring_baseline": billing.recurring_baseline,
    "round_payment_amount": billing.round_payment_amount,
    "term_end": billing.term_end,
    "enrich_region": customers.enrich_region,
    "subscription_profile": customers.subscription_profile,
    "customer_termination": customers.customer_termination,
    "assemble_customer": customers.assemble_customer,
    "inactive_customers": customers.inactive_customers,
    "subscription_status": customers.subscription_status,
    "age_band": customers.age_band,
    "birth_year": customers.birth_year,
    "email_pattern_check": customers.email_pattern_check,
    "msisdn_pattern_check": customers.msisdn_pattern_check,
    "check_unique_contacts": customers.check_unique_contacts,
    "check_not_null": checks.check_not_null,
    "check_primary_key": checks.check_primary_key,
    "check_foreign_keys": checks.check_foreign_keys,
    "check_exclusive_overlap": checks.check_exclusive_overlap,
    "check_open_tariff": checks.check_open_tariff,
    "check_inactive_closed": checks.check_inactive_closed,
    "check_self_calls": checks.check_self_calls,
    "check_usage_measures": checks.check_usage_measures,
    "check_ineligible_usage": checks.check_ineligible_usage,
    "customer_totals": reports.customer_totals,
    "customer_monthly_bill": reports.customer_monthly_bill,
    "customer_balance": reports.customer_balance,
    "late_billing_adjustments": reports.late_billing_adjustments,
    "tariff_advice": reports.tariff_advice,
    "revenue_by_product_month": reports.revenue_by_product_month,
    "daily_usage_summary": reports.daily_usage_summary,
    "active_subscriptions_on_date": reports.active_subscriptions_on_date,
    "tariff_coverage_gaps": reports.tariff_coverage_gaps,
    "channel_mix_by_age_band": reports.channel_mix_by_age_band,
    "payment_method_mix": reports.payment_method_mix,
    "top_subscriptions_by_usage": reports.top_subscriptions_by_usage,
    "tariff_chains": reports.tariff_chains,
    "approx_distinct_callers": reports.approx_distinct_callers,
    "usage_duration_quantiles": reports.usage_duration_quantiles,
    "late_usage_report": reports.late_usage_report,
    "redelivered_usage_report": reports.redelivered_usage_report,
    "fact_counts": reports.fact_counts,
    "table_has_rows": reports.table_has_rows,
    "latest_snapshot": layers.latest_snapshot,
    "latest_upload": layers.latest_upload,
    "dedup_snapshot_rows": layers.dedup_snapshot_rows,
    "snapshot_changes": layers.snapshot_changes,
    "subscriber_history": layers.subscriber_history,
    "snapshot_replace": layers.snapshot_replace,
    "raw_snapshot_append": layers.raw_snapshot_append,
    "create_only_copy": layers.create_only_copy,
    "export_payments_csv": layers.export_payments_csv,
    "sql_mart_materialize": layers.sql_mart_materialize,
    "parameterized_query": layers.parameterized_query,
    "clean_layer_bootstrap": layers.clean_layer_bootstrap,
    "assign_row_ids": loads.assign_row_ids,
    "order_by_event_time": loads.order_by_event_time,
    "append_increment_ids": loads.append_increment_ids,
    "usage_increment_load": loads.usage_increment_load,
    "charge_increment_load": loads.charge_increment_load,
    "payment_increment_load": loads.payment_increment_load,
    "parse_delivery_fields": deliveries.parse_delivery_fields,
    "union_distinct_deliveries": deliveries.union_distinct_deliveries,
    "landing_newest_files": deliveries.landing_newest_files,
    "subscriber_file_ingest": deliveries.subscriber_file_ingest,
    "assign_weighted": sampling.assign_weighted,
    "assign_conditional": sampling.assign_conditional,
    "sample_parent_keys": sampling.sample_parent_keys,
    "sample_two_stage": sampling.sample_two_stage,
    "sample_in_range": sampling.sample_in_range,
    "sample_mixture": sampling.sample_mixture,
    "fit_category_weights": sampling.fit_category_weights,
    "fit_payment_mixture": sampling.fit_payment_mixture,
    "synthetic_usage_volume": sampling.synthetic_usage_volume,
    "usage_rating_stream": feeds.usage_rating_stream,
    "charge_pricing_stream": feeds.charge_pricing_stream,
    "payment_append_stream": feeds.payment_append_stream,
    "subscriber_file_stream": feeds.subscriber_file_stream,
    "unpaid_bills": reports.unpaid_bills,
    "rebill_historic_prices": reports.rebill_historic_prices,
    "peak_simultaneous_calls": reports.peak_simultaneous_calls,
    "customer_identity_groups": customers.customer_identity_groups,
    "customer_retention": customers.customer_retention,
    "call_influence": customers.call_influence,
    "clean_layer_restore": layers.clean_layer_restore,
    "raw_fact_history": layers.raw_fact_history,
    "clean_layer_lifecycle": lifecycle.clean_layer_lifecycle,
    "quarantine_replay": lifecycle.quarantine_replay,
    "landing_csv_ingest": deliveries.landing_csv_ingest,
    "catalogue_file_load": catalogue_files.catalogue_file_load,
    "arrival_counts_stream": monitor.arrival_counts_stream,
}

# Reference SQL (DuckDB dialect, input tables as views under their own names).
REFERENCE_SQL: dict[str, str] = {
    "dashboard_mart": dashboard.DASHBOARD_SQL,
    "dashboard_compact": dashboard.DASHBOARD_COMPACT_SQL,
    "dashboard_from_raw": dashboard.DASHBOARD_FROM_RAW_SQL,
    "rate_usage": billing.RATE_USAGE_SQL,
    "price_charges": billing.PRICE_CHARGES_SQL,
    "charge_counter": billing.CHARGE_COUNTER_SQL,
    "billed_minutes": billing.BILLED_MINUTES_SQL,
    "sms_segments": billing.SMS_SEGMENTS_SQL,
    "sms_segment_audit": billing.SMS_SEGMENT_AUDIT_SQL,
    "load_gate": checks.LOAD_GATE_SQL,
    "dashboard_from_raw_layer": dashboard.DASHBOARD_FROM_SNAPSHOTS_SQL,
    "normalize_usage": billing.NORMALIZE_USAGE_SQL,
    "eligible_subscriptions": billing.ELIGIBLE_SUBSCRIPTIONS_SQL,
    "product_rates": billing.PRODUCT_RATES_SQL,
    "product_groups": billing.PRODUCT_GROUPS_SQL,
    "recurring_baseline": billing.RECURRING_BASELINE_SQL,
    "round_payment_amount": billing.ROUND_PAYMENT_AMOUNT_SQL,
    "term_end": billing.TERM_END_SQL,
    "enrich_region": customers.ENRICH_REGION_SQL,
    "subscription_profile": customers.SUBSCRIPTION_PROFILE_SQL,
    "customer_termination": customers.CUSTOMER_TERMINATION_SQL,
    "assemble_customer": customers.ASSEMBLE_CUSTOMER_SQL,
    "inactive_customers": customers.INACTIVE_CUSTOMERS_SQL,
    "subscription_status": customers.SUBSCRIPTION_STATUS_SQL,
    "age_band": customers.AGE_BAND_SQL,
    "birth_year": customers.BIRTH_YEAR_SQL,
    "email_pattern_check": customers.EMAIL_PATTERN_CHECK_SQL,
    "msisdn_pattern_check": customers.MSISDN_PATTERN_CHECK_SQL,
    "check_unique_contacts": customers.CHECK_UNIQUE_CONTACTS_SQL,
    "check_not_null": checks.CHECK_NOT_NULL_SQL,
    "check_primary_key": checks.CHECK_PRIMARY_KEY_SQL,
    "check_foreign_keys": checks.CHECK_FOREIGN_KEYS_SQL,
    "check_exclusive_overlap": checks.CHECK_EXCLUSIVE_OVERLAP_SQL,
    "check_open_tariff": checks.CHECK_OPEN_TARIFF_SQL,
    "check_inactive_closed": checks.CHECK_INACTIVE_CLOSED_SQL,
    "check_self_calls": checks.CHECK_SELF_CALLS_SQL,
    "check_usage_measures": checks.CHECK_USAGE_MEASURES_SQL,
    "check_ineligible_usage": checks.CHECK_INELIGIBLE_USAGE_SQL,
    "customer_totals": reports.CUSTOMER_TOTALS_SQL,
    "customer_monthly_bill": reports.CUSTOMER_MONTHLY_BILL_SQL,
    "customer_balance": reports.CUSTOMER_BALANCE_SQL,
    "late_billing_adjustments": reports.LATE_BILLING_ADJUSTMENTS_SQL,
    "tariff_advice": reports.TARIFF_ADVICE_SQL,
    "revenue_by_product_month": reports.REVENUE_BY_PRODUCT_MONTH_SQL,
    "daily_usage_summary": reports.DAILY_USAGE_SUMMARY_SQL,
    "active_subscriptions_on_date": reports.ACTIVE_SUBSCRIPTIONS_ON_DATE_SQL,
    "tariff_coverage_gaps": reports.TARIFF_COVERAGE_GAPS_SQL,
    "channel_mix_by_age_band": reports.CHANNEL_MIX_BY_AGE_BAND_SQL,
    "payment_method_mix": reports.PAYMENT_METHOD_MIX_SQL,
    "top_subscriptions_by_usage": reports.TOP_SUBSCRIPTIONS_BY_USAGE_SQL,
    "tariff_chains": reports.TARIFF_CHAINS_SQL,
    "late_usage_report": reports.LATE_USAGE_REPORT_SQL,
    "redelivered_usage_report": reports.REDELIVERED_USAGE_REPORT_SQL,
    "fact_counts": reports.FACT_COUNTS_SQL,
    "table_has_rows": reports.TABLE_HAS_ROWS_SQL,
    "latest_snapshot": layers.LATEST_SNAPSHOT_SQL,
    "latest_upload": layers.LATEST_UPLOAD_SQL,
    "dedup_snapshot_rows": layers.DEDUP_SNAPSHOT_ROWS_SQL,
    "snapshot_changes": layers.SNAPSHOT_CHANGES_SQL,
    "subscriber_history": layers.SUBSCRIBER_HISTORY_SQL,
    "snapshot_replace": layers.SNAPSHOT_REPLACE_SQL,
    "raw_snapshot_append": layers.RAW_SNAPSHOT_APPEND_SQL,
    "create_only_copy": layers.CREATE_ONLY_COPY_SQL,
    "export_payments_csv": layers.EXPORT_PAYMENTS_CSV_SQL,
    "sql_mart_materialize": layers.SQL_MART_MATERIALIZE_SQL,
    "parameterized_query": layers.PARAMETERIZED_QUERY_SQL,
    "clean_layer_bootstrap": layers.CLEAN_LAYER_BOOTSTRAP_SQL,
    "assign_row_ids": loads.ASSIGN_ROW_IDS_SQL,
    "order_by_event_time": loads.ORDER_BY_EVENT_TIME_SQL,
    "append_increment_ids": loads.APPEND_INCREMENT_IDS_SQL,
    "usage_increment_load": loads.USAGE_INCREMENT_LOAD_SQL,
    "charge_increment_load": loads.CHARGE_INCREMENT_LOAD_SQL,
    "payment_increment_load": loads.PAYMENT_INCREMENT_LOAD_SQL,
    "parse_delivery_fields": deliveries.PARSE_DELIVERY_FIELDS_SQL,
    "union_distinct_deliveries": deliveries.UNION_DISTINCT_DELIVERIES_SQL,
    "landing_newest_files": deliveries.LANDING_NEWEST_FILES_SQL,
    "subscriber_file_ingest": deliveries.SUBSCRIBER_FILE_INGEST_SQL,
    "assign_weighted": sampling.ASSIGN_WEIGHTED_SQL,
    "assign_conditional": sampling.ASSIGN_CONDITIONAL_SQL,
    "sample_parent_keys": sampling.SAMPLE_PARENT_KEYS_SQL,
    "sample_two_stage": sampling.SAMPLE_TWO_STAGE_SQL,
    "sample_in_range": sampling.SAMPLE_IN_RANGE_SQL,
    "sample_mixture": sampling.SAMPLE_MIXTURE_SQL,
    "fit_category_weights": sampling.FIT_CATEGORY_WEIGHTS_SQL,
    "usage_rating_stream": feeds.USAGE_RATING_STREAM_SQL,
    "charge_pricing_stream": feeds.CHARGE_PRICING_STREAM_SQL,
    "payment_append_stream": feeds.PAYMENT_APPEND_STREAM_SQL,
    "subscriber_file_stream": feeds.SUBSCRIBER_FILE_STREAM_SQL,
    "unpaid_bills": reports.UNPAID_BILLS_SQL,
    "rebill_historic_prices": reports.REBILL_HISTORIC_PRICES_SQL,
    "peak_simultaneous_calls": reports.PEAK_SIMULTANEOUS_CALLS_SQL,
    "customer_identity_groups": customers.CUSTOMER_IDENTITY_GROUPS_SQL,
    "customer_retention": customers.CUSTOMER_RETENTION_SQL,
    "clean_layer_restore": layers.CLEAN_LAYER_RESTORE_SQL,
    "raw_fact_history": layers.RAW_FACT_HISTORY_SQL,
    "clean_layer_lifecycle": lifecycle.CLEAN_LAYER_LIFECYCLE_SQL,
    "quarantine_replay": lifecycle.QUARANTINE_REPLAY_SQL,
    "arrival_counts_stream": monitor.ARRIVAL_COUNTS_STREAM_SQL,
}
