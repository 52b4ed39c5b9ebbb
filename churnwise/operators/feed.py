"""Reports over the change feed: movements, delivery delays, hot accounts and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.numeric import pct
from churnwise.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, utc_day, utc_month
from churnwise.operators.changes import (
    ORDER,
    churned_flag,
    contract_switches_from,
    current_subscribers,
    deduplicate_changes,
    is_reactivation,
    is_transition,
    latest_changes,
    transitions_from,
    with_previous_state,
)
from churnwise.operators.sequence import neighbour, time_bucket
from churnwise.operators.snapshots import month_span, month_spine
from churnwise.schema import RAW_ATTRIBUTES

MONEY_SUM = T.DecimalType(20, 2)


def monthly_churn_movements(changes: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per UTC month of the feed's span: sign-ups, churns, reactivations, erasures and churned MRR."""
    spark = changes.sparkSession
    ops = deduplicate_changes(changes, ("op", "changed_at")).groupBy(utc_month("changed_at").alias("month")).agg(
        F.count_if(F.col("op") == "insert").alias("signups"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
    )
    left, back = is_transition(), is_reactivation()
    turns = with_previous_state(changes, bucket).filter(left | back).groupBy(utc_month("changed_at").alias("month")).agg(
        F.count_if(left).alias("churns"),
        F.sum(F.when(left, F.col("MonthlyCharges"))).cast(MONEY_SUM).alias("churned_mrr"),
        F.count_if(back).alias("reactivations"),
    )
    spine = month_spine(spark, month_span(changes))
    out = spine.join(ops, "month", "left").join(turns, "month", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "month",
        F.coalesce("signups", zero).alias("signups"),
        F.coalesce("churns", zero).alias("churns"),
        F.coalesce("reactivations", zero).alias("reactivations"),
        F.coalesce("deletes", zero).alias("deletes"),
        F.coalesce("churned_mrr", F.lit(0).cast(MONEY_SUM)).alias("churned_mrr"),
    )


def late_change_report(changes: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of changed_at: changes, late first deliveries, worst delay and redeliveries."""
    per_change = changes.groupBy("change_id").agg(
        F.min("changed_at").alias("changed_at"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    delay = F.unix_micros("first_received_at") - F.unix_micros("changed_at")
    return (
        per_change.groupBy(utc_day("changed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count_if(delay > F.lit(late_after_seconds * MICROS_PER_SECOND)).alias("late_changes"),
            F.max(delay).alias("_max_delay"),
            F.sum("deliveries").alias("_rows"),
        )
        .select(
            "day",
            "changes",
            "late_changes",
            F.floor(F.col("_max_delay") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_delay_seconds"),
            (F.col("_rows") - F.col("changes")).cast("bigint").alias("redeliveries"),
        )
    )


def change_counts(changes: DataFrame) -> DataFrame:
    """Per customer: distinct changes and first/last changed_at (first deliveries)."""
    return deduplicate_changes(changes, ("customerID", "changed_at")).groupBy("customerID").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
    )


def top_changing_customers(changes: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most distinct changes, ranked (ties by customerID)."""
    top = change_counts(changes).orderBy(F.col("changes").desc(), F.col("customerID").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("customerID").asc()))
    return top.select(rank.cast("int").alias("rank"), "customerID", "changes", "first_changed_at", "last_changed_at")


def erased_customers_still_in_extract(changes: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Customers whose last change is a delete and who still occur in the raw extract."""
    erased = latest_changes(changes).filter(F.col("op") == "delete").select("customerID", F.col("changed_at").alias("deleted_at"))
    in_extract = subscribers.filter(F.col("customerID").isNotNull()).groupBy("customerID").agg(
        F.count(F.lit(1)).alias("extract_rows")
    )
    return erased.join(in_extract, "customerID", "inner").select("customerID", "deleted_at", "extract_rows")


def extract_feed_reconciliation(subscribers: DataFrame, changes: DataFrame) -> DataFrame:
    """Per raw attribute: customers compared and those whose extract and feed values differ.

    Compared customers occur exactly once in the extract and exist in the state
    rebuilt from the feed.  Values compare NULL-safely.
    """
    once = (
        subscribers.filter(F.col("customerID").isNotNull())
        .groupBy("customerID")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.first(a).alias(f"x_{a}") for a in RAW_ATTRIBUTES])
        .filter(F.col("_n") == 1)
    )
    feed = current_subscribers(changes).select("customerID", *[F.col(a).alias(f"f_{a}") for a in RAW_ATTRIBUTES])
    both = once.join(feed, "customerID", "inner")
    counts = both.agg(
        F.count(F.lit(1)).alias("compared"),
        *[F.count_if(~F.col(f"x_{a}").eqNullSafe(F.col(f"f_{a}"))).alias(f"m_{a}") for a in RAW_ATTRIBUTES],
    )
    rows = F.array(
        *[F.struct(F.lit(a).alias("column_name"), F.col(f"m_{a}").alias("mismatches")) for a in RAW_ATTRIBUTES]
    )
    return counts.select("compared", F.inline(rows)).select("column_name", "compared", "mismatches")


def customer_360(dim: DataFrame, changes: DataFrame, bucket: str = "hour") -> DataFrame:
    """One row per dimension row with its feed activity and first dated churn."""
    activity = change_counts(changes).select(
        "customerID", F.col("changes").alias("feed_changes"), "last_changed_at"
    )
    first_churn = churn_first(changes, bucket)
    per_customer = activity.join(first_churn, "customerID", "full_outer")
    joined = dim.join(per_customer, dim["customer_id"] == per_customer["customerID"], "left")
    return joined.select(
        "customer_id",
        "customer_sk",
        "churn_risk_label",
        "has_churned",
        F.coalesce("feed_changes", F.lit(0).cast("bigint")).alias("feed_changes"),
        "last_changed_at",
        "first_churned_at",
    )


def churn_first(changes: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each customer's first dated churn."""
    return (
        transitions_from(with_previous_state(changes, bucket))
        .groupBy("customerID")
        .agg(F.min("churned_at").alias("first_churned_at"))
    )


def contract_switches(changes: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per UTC month and (from, to) contract pair: the number of contract switches."""
    sw = contract_switches_from(with_previous_state(changes, bucket))
    return sw.groupBy(
        utc_month("changed_at").alias("month"),
        F.col("prev_contract").alias("from_contract"),
        F.col("contract_norm").alias("to_contract"),
    ).agg(F.count(F.lit(1)).alias("switches"))


def churn_after_price_change(changes: DataFrame, days: int = 90, bucket: str = "hour") -> DataFrame:
    """Churn within ``days`` after a customer's charge rose, fell or stayed, per direction.

    Counted are changes of customers who haven't churned before or with them, made
    at least ``days`` before the feed's end, so that the outcome is known.  From such
    a change on, the next churned one is where the flag turns.
    """
    end = changes.agg(F.max(F.unix_micros("changed_at"))).first()[0]
    window = days * MICROS_PER_DAY
    live = deduplicate_changes(changes, ("customerID", "op", "changed_at", "MonthlyCharges", "Churn")).filter(F.col("op") != "delete")
    live = live.select("change_id", "customerID", "changed_at", F.col("MonthlyCharges").alias("charge"), churned_flag().alias("churned"))
    keys = {"key": "customerID", "order": ORDER, "bucket": time_bucket("changed_at", bucket)}
    rows = neighbour(live, value=F.struct("charge", "churned"), name="before", **keys)
    rows = neighbour(rows, value=F.unix_micros("changed_at"), name="churn_at", candidate=F.col("churned"), direction="next", **keys)
    at, old, new = F.unix_micros("changed_at"), F.col("before.charge"), F.col("charge")
    counted = rows.filter(~F.col("churned") & ~F.col("before.churned") & old.isNotNull() & new.isNotNull() & (at <= F.lit(end) - window))
    direction = F.when(new > old, "increase").when(new < old, "decrease").otherwise("unchanged")
    left = f"churned_within_{days}_days"
    counts = counted.groupBy(direction.alias("direction")).agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col("churn_at") - at <= window).alias(left))
    return counts.select("direction", "changes", left, pct(left, "changes").alias("churn_rate_pct"))
