"""Jobs for the further breakdowns, approximate monitors and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import activity, analytics, approx, segment_analysis
from churnwise.operators.events import churn_events
from churnwise.operators.reports import revenue_summary_by
from churnwise.plans.feed import change_feed
from churnwise.plans.marts import built_dimension, raw_subscribers, stored_dimension
from churnwise.plans.publish import Publisher, layer_database, source_id, table_source
from churnwise.sources.files import table_path


def churn_by_segment_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn and active MRR per (contract type, internet service type) pair."""
    return analytics.churn_by_segment_pairs(built_dimension(spark, source_dir))


def churn_cube_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn for every combination and subtotal of contract, tenure segment and risk label."""
    return analytics.churn_cube(built_dimension(spark, source_dir))


def revenue_summary_by_contract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen revenue KPIs per contract type."""
    return revenue_summary_by(built_dimension(spark, source_dir), "contract_type")


def top_revenue_lost_churners_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 churn events with the largest remaining contract revenue lost."""
    return analytics.top_revenue_lost_churners(churn_events(built_dimension(spark, source_dir)))


def churn_rate_by_tenure_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate for each tenure in months."""
    return analytics.churn_rate_by_tenure_month(built_dimension(spark, source_dir))


def risk_score_calibration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed churn per rule score, with the cumulative share of customers."""
    return analytics.risk_score_calibration(built_dimension(spark, source_dir))


def service_bundle_churn_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn and mean charge per exact combination of the nine services."""
    return analytics.service_bundle_churn(built_dimension(spark, source_dir))


def duplicate_subscriber_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber ids delivered more than once in the extract, and whether copies conflict."""
    return analytics.duplicate_subscriber_report(raw_subscribers(spark, source_dir))


def raw_column_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, distinct values and longest text of each raw column."""
    return analytics.raw_column_profile(raw_subscribers(spark, source_dir))


def retention_target_list_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers at high or critical risk, highest charge first."""
    return analytics.retention_target_list(built_dimension(spark, source_dir))


def survival_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kaplan-Meier retention curve over tenure months per contract type."""
    return analytics.survival_curve(built_dimension(spark, source_dir))


def revenue_lost_by_segment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lost to churn per contract and tenure segment at churn."""
    return analytics.revenue_lost_by_segment(churn_events(built_dimension(spark, source_dir)))


def stratified_sample_subscribers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible 1% sample of dimension rows in every contract type."""
    return analytics.stratified_sample(built_dimension(spark, source_dir), fraction=0.01, seed=42)


def approx_active_subscribers_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct subscribers with changes per month."""
    return approx.approx_active_subscribers_by_month(change_feed(spark, source_dir))


def approx_distinct_customers_by_source_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct subscribers touched by each source system."""
    return approx.approx_distinct_customers_by_source(change_feed(spark, source_dir))


def approx_charge_quantiles_by_contract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of monthly charge per contract type."""
    return approx.approx_charge_quantiles_by_contract(built_dimension(spark, source_dir))


def approx_delivery_delay_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of delivery delay per day."""
    return approx.approx_delivery_delay_percentiles(change_feed(spark, source_dir))


def approx_heavy_change_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscribers holding at least 1% of all feed rows, with their counts."""
    return approx.approx_heavy_change_customers(change_feed(spark, source_dir))


def segment_churn_intervals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate of every segment value with its 95% confidence interval."""
    return segment_analysis.segment_churn_intervals(stored_dimension(spark, source_dir))


def service_effect_on_churn_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn with and without each service among otherwise comparable customers."""
    return segment_analysis.service_effect_on_churn(stored_dimension(spark, source_dir))


def worst_churn_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Large segments of any depth in which every condition makes churn worse."""
    return segment_analysis.worst_churn_segments(stored_dimension(spark, source_dir))


def rolling_active_subscribers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct subscribers with changes over the 7, 30 and 90 days up to each day.

    The stored daily sketches take in only deliveries received since the last run.
    """
    publisher, name = Publisher(spark), "daily_customer_sketches"
    stored = f"`{layer_database('marts')}`.`{name}`"
    changes, feed = change_feed(spark, source_dir), source_id(table_path(source_dir, "subscriber_changes"))
    known, _, since = table_source(spark, stored).partition(".")
    newest = changes.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    if known != feed:
        sketches = activity.daily_sketches(changes)
    elif int(since) < newest:
        new = changes.where(F.col("received_at") > F.timestamp_micros(F.lit(int(since))))
        sketches = activity.merged_sketches(spark.table(stored), activity.daily_sketches(new))
    else:
        return activity.rolling_active_subscribers(spark.table(stored))
    return activity.rolling_active_subscribers(publisher.publish_extra_table("marts", name, sketches, f"{feed}.{newest}"))
