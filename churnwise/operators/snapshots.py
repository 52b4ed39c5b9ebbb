"""Subscriber state at month ends, rebuilt from the change feed.

The state at instant X is each customer's last change before X; a customer
exists unless that change is a delete.  Instead of materialising every
(customer, month) pair, each customer's changes are reduced to one state row
per month in which it changed (a partial aggregate), valid until the next such
month.  A month-end measure is then a running total of per-month deltas: a
state row adds its contribution in its own month and retracts it in the month
its successor starts.  Work and shuffles grow with the number of changes, not
with customers x months, and no hot customer lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.text import yes_flag
from churnwise.functions.time import micros_of, utc_month
from churnwise.operators.changes import is_busy, last_state
from churnwise.schema import RAW_ATTRIBUTES


def month_span(changes: DataFrame) -> tuple[date, date] | None:
    """The first and last UTC month of changed_at in the feed (None for an empty feed).

    Two dates from one global aggregate: a bounded value, read to the driver so
    later steps can use it as a literal.
    """
    m = utc_month("changed_at")
    row = changes.agg(F.min(m).alias("first_month"), F.max(m).alias("last_month")).first()
    if row is None or row["first_month"] is None:
        return None
    return row["first_month"], row["last_month"]


def month_spine(spark: SparkSession, span: tuple[date, date] | None) -> DataFrame:
    """Every month (its first day) of a span."""
    if span is None:
        return spark.createDataFrame([], "month date")
    first, last = span
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def monthly_states(changes: DataFrame, attributes: Sequence[str] = RAW_ATTRIBUTES) -> DataFrame:
    """Per customer and month with changes: the month's last change and the next such month.

    The state holds at the end of every month from ``month`` up to, not including,
    ``next_month``.  Columns as in ``period_states``.
    """
    return period_states(changes, "month", utc_month("changed_at"), attributes)


def period_states(changes: DataFrame, period: str, start: Column, attributes: Sequence[str] = RAW_ATTRIBUTES) -> DataFrame:
    """Per customer and period with changes: the period's last change and the next such period.

    ``start`` is the first day of the period that a change falls into.  Columns:
    customerID, the period and ``next_`` period (NULL for the latest), op,
    change_id, changed_at and the raw ``attributes`` asked for.

    One shuffle brings all changes of an ordinary customer together.  Those of busy
    customers are combined before they meet.
    """
    rows = changes.select("customerID", "op", "change_id", "changed_at", "received_at", *attributes)
    busy = is_busy(changes)
    most = _states_of(rows.filter(~busy).repartition("customerID"), period, start, attributes)
    return most.unionByName(_states_of(rows.filter(busy), period, start, attributes))


def states_at(changes: DataFrame, instants: Sequence[datetime], attributes: Sequence[str] = RAW_ATTRIBUTES) -> DataFrame:
    """Each customer's last change before each of the ``instants``, which ``at`` names.

    The feed is read and shuffled once for all instants.  No task sorts a whole input
    file, so its memory depends on the number of shuffle partitions.
    """
    times = [F.timestamp_micros(F.lit(m)) for m in sorted({micros_of(i) for i in instants})]
    passed = sum(((F.col("changed_at") >= t).cast("int") for t in times), F.lit(0))
    states = period_states(changes.filter(F.col("changed_at") < times[-1]), "period", passed, attributes)
    holds = F.slice(F.array(*times), F.col("period") + 1, F.coalesce("next_period", F.lit(len(times))) - F.col("period"))
    return states.withColumn("at", F.explode(holds)).drop("period", "next_period")


def _states_of(rows: DataFrame, period: str, start: Column, attributes: Sequence[str]) -> DataFrame:
    per_period = rows.groupBy("customerID", start.alias(period)).agg(last_state(attributes).alias("s"))
    w = Window.partitionBy("customerID").orderBy(period)
    return per_period.select(
        "customerID",
        period,
        F.lead(period).over(w).alias(f"next_{period}"),
        F.col("s.op").alias("op"),
        F.col("s.change_id").alias("change_id"),
        F.col("s.changed_at").alias("changed_at"),
        *[F.col(f"s.{a}").alias(a) for a in attributes],
    )


def is_active_state() -> Column:
    """The state exists (not a delete) and its churn flag is not ``yes``."""
    return (F.col("op") != "delete") & ~yes_flag("Churn")


def month_end_totals(
    rows: DataFrame,
    groups: Sequence[str],
    values: Sequence[str],
    last_month: date,
) -> DataFrame:
    """Running month-end sums of ``values`` per group, one row per month the group spans.

    ``rows`` hold state rows with ``month``, ``next_month``, the group columns
    and additive value columns.  A group's rows run from the first month it has
    a delta to the span's last month; months without deltas repeat the total.
    """
    g = list(groups)
    plus = rows.select("month", *g, *[F.col(v) for v in values])
    minus = rows.filter(F.col("next_month").isNotNull()).select(
        F.col("next_month").alias("month"), *g, *[(-F.col(v)).alias(v) for v in values]
    )
    deltas = plus.unionByName(minus).groupBy("month", *g).agg(*[F.sum(v).alias(v) for v in values])
    order = Window.partitionBy(*g).orderBy("month") if g else Window.orderBy("month")
    running = deltas.select(
        "month",
        *g,
        *[F.sum(v).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(v) for v in values],
        F.lead("month").over(order).alias("_until"),
    )
    filled = running.select(
        F.explode(
            F.sequence(
                "month",
                F.coalesce(F.add_months("_until", -1), F.lit(last_month)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
        *g,
        *values,
    )
    return filled
