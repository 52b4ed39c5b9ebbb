"""Jobs over the subscriber change feed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.time import MICROS_PER_DAY, month_end_micros
from churnwise.operators import changes as ch
from churnwise.operators import feed, history
from churnwise.operators.change_dates import churn_change_dates
from churnwise.operators.extract_changes import as_changes, compared_customers
from churnwise.operators.month_close import month_close_restatements, month_closes
from churnwise.operators.quality_history import quality_history, relations_over_time
from churnwise.operators.snapshots import month_span, monthly_states
from churnwise.plans.incremental import LandingTable
from churnwise.plans.marts import built_dimension, raw_subscribers
from churnwise.plans.merge import merge_changes_into_dimension
from churnwise.plans.publish import FEED_DATABASE, Publisher, layer_database, publish_table, source_id, source_version, table_source
from churnwise.schema import RAW_ATTRIBUTES
from churnwise.session import fresh_path
from churnwise.sources.files import read_changes, read_quality_rules, table_path

DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)
MIGRATION_START = datetime(2025, 1, 1, tzinfo=timezone.utc)
MIGRATION_END = datetime(2026, 1, 1, tzinfo=timezone.utc)


def change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change feed of a folder, every delivery as received."""
    return read_changes(spark, table_path(source_dir, "subscriber_changes"))


def deduplicate_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the deduplicated change table; return it read back."""
    out = ch.deduplicate_changes(change_feed(spark, source_dir))
    return Publisher(spark).publish_extra_table("staging", "subscriber_changes_deduplicated", out)


def current_subscribers_from_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each subscriber's latest raw record from the feed; erased subscribers left out."""
    return ch.current_subscribers(change_feed(spark, source_dir))


def subscriber_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the type-2 history table; return it read back."""
    out = ch.subscriber_history(change_feed(spark, source_dir))
    return Publisher(spark).publish_extra_table("marts", "subscriber_history", out)


def refresh_subscriber_history(spark: SparkSession, database: str, table: str, landed: DataFrame, new_changes: DataFrame) -> DataFrame:
    """Apply newly landed changes to a published history table; return it read back."""
    return publish_table(ch.refresh_history(spark.table(f"`{database}`.`{table}`"), landed, new_changes), database, table)


def churn_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated churn events: changes where a subscriber's churn flag turns from no to yes."""
    return ch.churn_transitions(change_feed(spark, source_dir))


def monthly_churn_movements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of the feed: sign-ups, churns, reactivations, erasures and churned MRR."""
    return feed.monthly_churn_movements(change_feed(spark, source_dir))


def late_change_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: changes, late first deliveries, worst delay in seconds and redeliveries."""
    return feed.late_change_report(change_feed(spark, source_dir))


def validate_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write valid deliveries to one table and the others, with the reasons, to a quarantine table; return one row per reason."""
    changes, pub = change_feed(spark, source_dir), Publisher(spark)
    pub.publish_extra_table("staging", "valid_changes", ch.valid_changes(changes))
    return ch.reasons_of(pub.publish_extra_table("staging", "quarantined_changes", ch.invalid_changes(changes)))


def top_changing_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 subscribers with the most distinct changes (provisioning loops, hot accounts)."""
    return feed.top_changing_customers(change_feed(spark, source_dir))


def erased_customers_still_in_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compliance check: subscribers erased in the feed that the extract still holds."""
    return feed.erased_customers_still_in_extract(change_feed(spark, source_dir), raw_subscribers(spark, source_dir))


def extract_feed_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: how many once-only extract customers disagree with the feed's state."""
    return feed.extract_feed_reconciliation(raw_subscribers(spark, source_dir), change_feed(spark, source_dir))


def customer_360_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per dimension customer with feed activity and first dated churn."""
    return feed.customer_360(built_dimension(spark, source_dir), change_feed(spark, source_dir))


def contract_switches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and (from, to) contract pair: subscribers switching contract type."""
    return feed.contract_switches(change_feed(spark, source_dir))


def churn_after_price_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn within 90 days after a rise, a cut or no change of the monthly charge."""
    return feed.churn_after_price_change(change_feed(spark, source_dir))


def dimension_as_of_job(spark: SparkSession, source_dir: str, instant: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The customer dimension as it would have been built at an instant (default 2025-07-01 UTC)."""
    return history.dimension_as_of(change_feed(spark, source_dir), instant)


def monthly_mrr_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active subscribers and MRR at each month end, rebuilt from the feed."""
    return history.monthly_mrr_series(change_feed(spark, source_dir))


def mrr_movements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's MRR change split into new, expansion, contraction and churned revenue."""
    return history.mrr_movements(change_feed(spark, source_dir))


def monthly_revenue_summary_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen revenue KPIs at every month end, from the state rebuilt from the feed."""
    return history.monthly_revenue_summary_history(change_feed(spark, source_dir))


def contract_churn_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn by contract type at every month end, from the state rebuilt from the feed."""
    return history.contract_churn_history(change_feed(spark, source_dir))


def segment_churn_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn of every value of the six segment dimensions at every month end."""
    return history.segment_churn_trend(change_feed(spark, source_dir))


def changes_from_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write what changed between the feed's state and the extract as change records; return customer, op and attributes.

    Customers set aside go to a table of their own, with the reason.
    """
    changes, pub, path = change_feed(spark, source_dir), Publisher(spark), fresh_path(spark, "compared_customers")
    compared_customers(raw_subscribers(spark, source_dir), changes).write.parquet(path)
    found = spark.read.parquet(path)
    last_id = changes.agg(F.max("change_id")).first()[0] or 0
    pub.publish_extra_table("staging", "extract_set_aside", found.where("reason IS NOT NULL").select("customerID", "reason"))
    return pub.publish_extra_table("staging", "extract_changes", as_changes(found, last_id)).select("customerID", "op", *RAW_ATTRIBUTES)


def month_close_restatements_job(spark: SparkSession, source_dir: str, grace_days: int = 0) -> DataFrame:
    """Close each month's recurring revenue once and compare it with what all changes give now.

    A month is stored when deliveries from after its closing have arrived; later
    runs add months and leave the stored ones as they are.
    """
    changes, pub = change_feed(spark, source_dir), Publisher(spark)
    name = f"month_closes_{source_id(table_path(source_dir, 'subscriber_changes'))}_{grace_days}"
    table = f"`{layer_database('marts')}`.`{name}`"
    closes = month_closes(changes, grace_days).cache()  # a row per month, needed for the stored table and for the report
    newest = changes.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    closed = closes.where(month_end_micros("month") + grace_days * MICROS_PER_DAY <= newest)
    if spark.catalog.tableExists(table):
        stored = spark.table(table)
        closed = stored.unionByName(closed.join(stored, "month", "left_anti"))
    stored = pub.publish_extra_table("marts", name, closed)
    return month_close_restatements(changes, stored.unionByName(closes.join(stored, "month", "left_anti")), grace_days)


def churn_change_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of weeks in which each segment's churn rate kept one level."""
    return churn_change_dates(change_feed(spark, source_dir))


def data_quality_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures of every declared quality rule at each month end, from the state rebuilt from the feed."""
    changes = change_feed(spark, source_dir)
    rules = read_quality_rules(spark, table_path(source_dir, "quality_rules"))
    span = month_span(changes)
    path = fresh_path(spark, "monthly_states")
    monthly_states(changes).write.parquet(path)  # read once for each relation
    return quality_history(relations_over_time(spark.read.parquet(path), span[1]) if span else {}, rules, span)


def signup_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each monthly sign-up cohort still active at every later month end."""
    return history.signup_cohort_retention(change_feed(spark, source_dir))


def risk_label_migration_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by churn risk label at 2025-01-01 and at 2026-01-01 (UTC)."""
    return history.risk_label_migration(change_feed(spark, source_dir), MIGRATION_START, MIGRATION_END)


def merge_changes_into_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the whole feed into the dimension of the marts that follow the feed.

    That dimension begins as the extract's.  Later runs go on from the merged table.
    """
    pub = Publisher(spark, default_database=FEED_DATABASE)
    version = source_version(spark, table_path(source_dir, "subscribers"))
    if table_source(spark, pub.qualified("dim_customers")) != version:
        pub.publish("dim_customers", built_dimension(spark, source_dir), version)
        pub.publish_views()
    return merge_changes_into_dimension(spark, pub.database("dim_customers"), "dim_customers", change_feed(spark, source_dir))


def quarterly_cutoffs(feed_df: DataFrame) -> list[datetime]:
    """Run cutoffs for a backfill: each quarter end within the feed, then its last delivery."""
    row = feed_df.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if row is None or row["lo"] is None:
        return []
    lo, hi = row["lo"].astimezone(timezone.utc), row["hi"].astimezone(timezone.utc)
    cuts = []
    year, quarter = lo.year, (lo.month - 1) // 3
    while True:
        quarter += 1
        if quarter == 4:
            year, quarter = year + 1, 0
        edge = datetime(year, quarter * 3 + 1, 1, tzinfo=timezone.utc)
        if edge > hi:
            break
        cuts.append(edge)
    cuts.append(hi)
    return cuts


def incremental_change_loads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill a fresh landing table in quarterly runs; return the landed changes."""
    feed_df = change_feed(spark, source_dir)
    landing = LandingTable(spark, fresh_path(spark, "landing"))
    for cutoff in quarterly_cutoffs(feed_df):
        landing.load(feed_df, cutoff)
    return landing.read()
