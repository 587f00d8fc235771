"""Every job with a DuckDB statement, compared as multisets on the small
copy of the tables that holds nulls, repeated rows and repeated keys."""

import pytest

from feedmart.plans import activity, backfill, deliveries, gate, loads, quality, recovery
from feedmart.streaming import ingest
from tests.compare import assert_matches

CHECKS = [
    (gate.select_current_delivery, gate.SELECT_CURRENT_DELIVERY_SQL),
    (gate.validate_feed, gate.VALIDATE_FEED_SQL),
    (gate.stage_current_content, gate.STAGE_CURRENT_CONTENT_SQL),
    (gate.quarantine_rejects, gate.QUARANTINE_REJECTS_SQL),
    (gate.reject_reasons_report, gate.REJECT_REASONS_REPORT_SQL),
    (gate.custom_quality_rule, gate.CUSTOM_QUALITY_RULE_SQL),
    (gate.file_gate_summary, gate.FILE_GATE_SUMMARY_SQL),
    (deliveries.missing_deliveries, deliveries.MISSING_DELIVERIES_SQL),
    (deliveries.late_deliveries, deliveries.LATE_DELIVERIES_SQL),
    (deliveries.delivery_diff, deliveries.DELIVERY_DIFF_SQL),
    (deliveries.exact_duplicate_lines, deliveries.EXACT_DUPLICATE_LINES_SQL),
    (deliveries.repeated_header_lines, deliveries.REPEATED_HEADER_LINES_SQL),
    (deliveries.client_delivery_scorecard, deliveries.CLIENT_DELIVERY_SCORECARD_SQL),
    (activity.monthly_client_kpis, activity.MONTHLY_CLIENT_KPIS_SQL),
    (activity.cohort_retention, activity.COHORT_RETENTION_SQL),
    (activity.churned_customers, activity.CHURNED_CUSTOMERS_SQL),
    (activity.reactivated_customers, activity.REACTIVATED_CUSTOMERS_SQL),
    (activity.customer_lifetime_totals, activity.CUSTOMER_LIFETIME_TOTALS_SQL),
    (activity.top_customers_by_payment, activity.TOP_CUSTOMERS_BY_PAYMENT_SQL),
    (activity.region_activity, activity.REGION_ACTIVITY_SQL),
    (activity.running_customer_count, activity.RUNNING_CUSTOMER_COUNT_SQL),
    (activity.period_over_period_growth, activity.PERIOD_OVER_PERIOD_GROWTH_SQL),
    (activity.rfm_features, activity.RFM_FEATURES_SQL),
    (activity.customer_timeline, activity.CUSTOMER_TIMELINE_SQL),
    (quality.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    (quality.key_collision_report, quality.KEY_COLLISION_REPORT_SQL),
    (quality.region_miss_report, quality.REGION_MISS_REPORT_SQL),
    (quality.region_name_suggestions, quality.REGION_NAME_SUGGESTIONS_SQL),
    (quality.customer_attribute_drift, quality.CUSTOMER_ATTRIBUTE_DRIFT_SQL),
    (quality.negative_measure_report, quality.NEGATIVE_MEASURE_REPORT_SQL),
    (quality.email_case_variants, quality.EMAIL_CASE_VARIANTS_SQL),
    (quality.timezone_boundary_audit, quality.TIMEZONE_BOUNDARY_AUDIT_SQL),
    (quality.staging_stats, quality.STAGING_STATS_SQL),
    (quality.distribution_shift, quality.DISTRIBUTION_SHIFT_SQL),
    (recovery.recover_empty_payments, recovery.RECOVER_EMPTY_PAYMENTS_SQL),
    (loads.dimension_snapshot, loads.DIMENSION_SNAPSHOT_SQL),
    (loads.customer_delta, loads.CUSTOMER_DELTA_SQL),
    (loads.monthly_load, loads.MONTHLY_LOAD_SQL),
    (loads.load_all_clients_for_period, loads.LOAD_ALL_CLIENTS_FOR_PERIOD_SQL),
    (backfill.customer_age_profile, backfill.CUSTOMER_AGE_PROFILE_SQL),
    (backfill.mart_fanout_report, backfill.MART_FANOUT_REPORT_SQL),
    (backfill.latest_mart_snapshot, backfill.LATEST_MART_SNAPSHOT_SQL),
    (backfill.compact_dimension, backfill.COMPACT_DIMENSION_SQL),
    (ingest.stream_feed_ingest, ingest.STREAM_FEED_INGEST_SQL),
    (ingest.stream_new_customers, ingest.STREAM_NEW_CUSTOMERS_SQL),
    (ingest.stream_reject_counts, ingest.STREAM_REJECT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
def test_matches_duckdb_on_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_backfill_and_its_marts_match_duckdb(spark, sf0001):
    from feedmart.plans.backfill import plan_backfill
    from feedmart.sources.tables import FeedTables
    b = plan_backfill(FeedTables.load(spark, sf0001))
    assert_matches(b.dimension.select("client_code", "period", "cust_id", "reg_date", "region_id"),
                   sf0001, backfill.BACKFILL_ALL_PERIODS_SQL)
    assert_matches(b.marts().drop("active"), sf0001, backfill.BACKFILL_MARTS_SQL)
