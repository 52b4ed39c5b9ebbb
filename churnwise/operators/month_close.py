"""Recurring revenue as each month closed it, and how far later deliveries restate it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.text import yes_flag
from churnwise.functions.time import MICROS_PER_DAY, utc_month
from churnwise.operators.changes import deduplicate_changes, last_state
from churnwise.operators.history import MONEY_SUM, monthly_mrr_series
from churnwise.operators.snapshots import month_end_totals, month_span, month_spine

MONEY_ATTRIBUTES = ("MonthlyCharges", "Churn")
CLOSE_SCHEMA = "month date, active_at_close bigint, mrr_at_close decimal(20,2)"


def _with_first_close(changes: DataFrame, grace_days: int) -> DataFrame:
    """Changes as first received, with the month of their time and the first month that closes with them."""
    received = F.timestamp_micros(F.unix_micros("received_at") - F.lit(grace_days * MICROS_PER_DAY))
    dated = deduplicate_changes(changes, ("customerID", "op", "changed_at", "received_at", *MONEY_ATTRIBUTES)).withColumn("happened", utc_month("changed_at"))
    return dated.withColumn("month", F.greatest("happened", utc_month(received)))


def month_closes(changes: DataFrame, grace_days: int = 0) -> DataFrame:
    """Active customers and their monthly charges at each month end, as known ``grace_days`` after it.

    A change counts from the first month that closed with it.  A customer's state
    in a month is the latest of all changes that count by then, so a late change
    never hides a newer one.  One row per customer and month with news is enough.
    """
    span = month_span(changes)
    if span is None:
        return changes.sparkSession.createDataFrame([], CLOSE_SCHEMA)
    counted = _with_first_close(changes, grace_days).where(F.col("month") <= F.lit(span[1]))
    news = counted.groupBy("customerID", "month").agg(last_state(MONEY_ATTRIBUTES).alias("s"))
    months = Window.partitionBy("customerID").orderBy("month")
    states = news.select("month", F.lead("month").over(months).alias("next_month"), F.max("s").over(months.rowsBetween(Window.unboundedPreceding, 0)).alias("s"))
    active = (F.col("s.op") != "delete") & ~yes_flag(F.col("s.Churn"))
    charge = F.when(active, F.coalesce("s.MonthlyCharges", F.lit(0))).otherwise(0).cast(MONEY_SUM)
    rows = states.select("month", "next_month", active.cast("int").alias("active_at_close"), charge.alias("mrr_at_close"))
    totals = month_end_totals(rows, [], ["active_at_close", "mrr_at_close"], span[1])
    return month_spine(changes.sparkSession, span).join(totals, "month", "left").select(
        "month", F.coalesce("active_at_close", F.lit(0)).alias("active_at_close"), F.coalesce("mrr_at_close", F.lit(0)).cast(MONEY_SUM).alias("mrr_at_close")
    )


def month_close_restatements(changes: DataFrame, closes: DataFrame, grace_days: int = 0) -> DataFrame:
    """Each month's figures at its close next to those from all changes, and how many changes came after the close."""
    span = month_span(changes)
    series = monthly_mrr_series(changes).withColumnsRenamed({"active_customers": "active_restated", "mrr": "mrr_restated"})
    joined = closes.join(series, "month")
    late = F.lit(0).cast("bigint").alias("late_changes")
    if span is not None:
        missed = _with_first_close(changes, grace_days).where("month > happened")
        until = F.when(F.col("month") <= F.lit(span[1]), F.col("month"))
        waiting = missed.select(F.col("happened").alias("month"), until.alias("next_month"), F.lit(1).alias("late"))
        joined = joined.join(month_end_totals(waiting, [], ["late"], span[1]), "month", "left")
        late = F.coalesce("late", F.lit(0)).cast("bigint").alias("late_changes")
    difference = (F.col("mrr_restated") - F.col("mrr_at_close")).cast(MONEY_SUM).alias("mrr_difference")
    return joined.select("month", "active_at_close", "mrr_at_close", "active_restated", "mrr_restated", difference, late)
