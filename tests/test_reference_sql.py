"""Each job against DuckDB SQL that states its result, on the small and the odd tables."""

import pytest

from churnwise.plans import feed, marts, reports, streams
from churnwise.sql import reference_names, reference_sql
from tests.conftest import data_dir
from tests.helpers import compare, duck

JOBS = {
    "stage_subscribers": marts.stage_subscribers_job,
    "enrich_subscribers": marts.enrich_subscribers_job,
    "build_customer_dimension": marts.build_customer_dimension_job,
    "build_churn_events": marts.build_churn_events_job,
    "churn_by_segment_report": marts.churn_by_segment_report_job,
    "service_adoption_report": marts.service_adoption_report_job,
    "revenue_summary_report": marts.revenue_summary_report_job,
    "publish_marts": marts.publish_marts_job,
    "segment_churn": marts.segment_churn_job,
    "check_not_null": marts.check_not_null_job,
    "check_unique": marts.check_unique_job,
    "check_accepted_values": marts.check_accepted_values_job,
    "check_accepted_range": marts.check_accepted_range_job,
    "check_relationship": marts.check_relationship_job,
    "service_flags_long": marts.service_flags_long_job,
    "churn_risk_scores": marts.churn_risk_scores_job,
    "quarantined_subscribers": marts.quarantined_subscribers_job,
    "deduplicate_changes": feed.deduplicate_changes_job,
    "current_subscribers_from_changes": feed.current_subscribers_from_changes_job,
    "subscriber_history": feed.subscriber_history_job,
    "churn_transitions": feed.churn_transitions_job,
    "monthly_churn_movements": feed.monthly_churn_movements_job,
    "late_change_report": feed.late_change_report_job,
    "incremental_change_loads": feed.incremental_change_loads_job,
    "validate_changes": feed.validate_changes_job,
    "top_changing_customers": feed.top_changing_customers_job,
    "erased_customers_still_in_extract": feed.erased_customers_still_in_extract_job,
    "extract_feed_reconciliation": feed.extract_feed_reconciliation_job,
    "customer_360": feed.customer_360_job,
    "contract_switches": feed.contract_switches_job,
    "dimension_as_of": feed.dimension_as_of_job,
    "monthly_mrr_series": feed.monthly_mrr_series_job,
    "mrr_movements": feed.mrr_movements_job,
    "monthly_revenue_summary_history": feed.monthly_revenue_summary_history_job,
    "contract_churn_history": feed.contract_churn_history_job,
    "signup_cohort_retention": feed.signup_cohort_retention_job,
    "segment_churn_trend": feed.segment_churn_trend_job,
    "risk_label_migration": feed.risk_label_migration_job,
    "changes_from_extract": feed.changes_from_extract_job,
    "churn_by_segment_pairs": reports.churn_by_segment_pairs_job,
    "churn_cube": reports.churn_cube_job,
    "revenue_summary_by_contract": reports.revenue_summary_by_contract_job,
    "top_revenue_lost_churners": reports.top_revenue_lost_churners_job,
    "churn_rate_by_tenure_month": reports.churn_rate_by_tenure_month_job,
    "risk_score_calibration": reports.risk_score_calibration_job,
    "service_bundle_churn": reports.service_bundle_churn_job,
    "duplicate_subscriber_report": reports.duplicate_subscriber_report_job,
    "raw_column_profile": reports.raw_column_profile_job,
    "retention_target_list": reports.retention_target_list_job,
    "survival_curve": reports.survival_curve_job,
    "revenue_lost_by_segment": reports.revenue_lost_by_segment_job,
    "approx_heavy_change_customers": reports.approx_heavy_change_customers_job,
    "stream_current_subscribers": streams.stream_current_subscribers_job,
    "stream_daily_change_counts": streams.stream_daily_change_counts_job,
    "stream_segment_churn": streams.stream_segment_churn_job,
    "stream_churn_transitions": streams.stream_churn_transitions_job,
}

STAMPS = ("updated_at", "_loaded_at")


def test_every_reference_query_has_a_job():
    for name in reference_names(include_unstamped=True):
        assert name.replace("__unstamped", "") in JOBS, name


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_names(include_unstamped=True))
def test_job_matches_reference_sql(spark, tables, name):
    folder = data_dir(tables)
    job = JOBS[name.replace("__unstamped", "")]
    drop = STAMPS if name.endswith("__unstamped") else ()
    compare(job(spark, folder), duck(folder), reference_sql(name), drop)
