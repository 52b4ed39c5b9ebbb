"""The nightly run: take in new change deliveries and bring every published relation up to date."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.time import instant_literal, micros_of
from churnwise.operators.changes import invalid_changes, last_state, valid_changes
from churnwise.operators.events import churn_events
from churnwise.plans.feed import change_feed
from churnwise.plans.marts import built_dimension
from churnwise.plans.merge import merged_dimension
from churnwise.plans.publish import FEED_DATABASE, Publisher, publish_reports, source_version, table_source
from churnwise.schema import RAW_ATTRIBUTES
from churnwise.session import fresh_path
from churnwise.sources.files import table_path


def last_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each customer's last change as first delivered, in the columns that further deliveries can join."""
    last = deliveries.groupBy("customerID").agg(last_state().alias("s"))
    received = F.timestamp_micros(-F.col("s._earliest")).alias("received_at")
    return last.select("customerID", "s.change_id", "s.changed_at", received, "s.op", *[f"s.{a}" for a in RAW_ATTRIBUTES])


def nightly_update(spark: SparkSession, source_dir: str, cutoff: datetime, publisher: Publisher) -> DataFrame:
    """Apply the deliveries received since the last run, up to ``cutoff``; return the revenue summary.

    Between runs a table keeps each customer's last valid change, so a run reads
    only new deliveries, and a late change never overrides a newer one.  That
    table also carries the cutoff.  It is replaced last, in one step: a run that
    stops earlier is repeated from the same state and gives the same relations.
    """
    feed_id = hashlib.md5(source_dir.encode()).hexdigest()[:12]
    database = publisher.database("dim_customers")
    state, rejected = f"last_changes_{feed_id}", f"rejected_changes_{feed_id}"
    since = table_source(spark, f"`{database}`.`{state}`")
    new = change_feed(spark, source_dir).where(F.col("received_at") <= instant_literal(cutoff))
    invalid, valid = invalid_changes(new), valid_changes(new).select("customerID", "change_id", "changed_at", "received_at", "op", *RAW_ATTRIBUTES)
    if since:
        after = F.col("received_at") > F.timestamp_micros(F.lit(int(since)))
        invalid = invalid.where(after).unionByName(spark.table(f"`{database}`.`{rejected}`")).distinct()
        valid = valid.where(after).unionByName(spark.table(f"`{database}`.`{state}`"))
    path = fresh_path(spark, "nightly")
    last_deliveries(valid).write.parquet(path)
    latest = spark.read.parquet(path)

    version = source_version(spark, table_path(source_dir, "subscribers"))
    publisher.publish_extra_table("marts", rejected, invalid)
    dim = publisher.publish("dim_customers", merged_dimension(built_dimension(spark, source_dir), latest), version)
    publisher.publish_views()
    publisher.publish("fct_churn_events", churn_events(dim))
    summary = publish_reports(publisher, dim)["agg_revenue_summary"]
    publisher.publish_extra_table("marts", state, latest, source=str(max(micros_of(cutoff), int(since or 0))))
    return summary.drop("updated_at")


def nightly_update_job(spark: SparkSession, source_dir: str, cutoff: datetime | None = None) -> DataFrame:
    """Bring the published relations up to ``cutoff`` (default: now) and return the revenue summary."""
    return nightly_update(spark, source_dir, cutoff or datetime.now().astimezone(), Publisher(spark, default_database=FEED_DATABASE))
