"""The subscriber change feed: deduplication, latest state, history and churn events.

A change is one ``change_id``; its deliveries are its rows and the first
delivery is the one received earliest.  A customer's changes are ordered by
``changed_at``, ties broken by ``change_id``.  Per-customer "latest" questions
are answered with a max-by aggregate (partially aggregated before the shuffle,
so a hot customer costs one row per task); "previous/next change" questions
use the bucketed neighbour lookup of :mod:`churnwise.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.text import is_malformed_number, norm, yes_flag
from churnwise.functions.time import instant_literal
from churnwise.operators.sequence import neighbour, time_bucket
from churnwise.schema import CHANGE_COLUMNS, RAW_ATTRIBUTES

ORDER = ("changed_at", "change_id")
OPS = ("insert", "update", "delete")
STATE_COLUMNS = ("customerID", "op", "changed_at", "tenure", "Contract", "MonthlyCharges", "Churn")  # what churn and contract reports need
BUSY_SHARE = 0.005  # of all rows; a customer with more is spread over several tasks


def deduplicate_changes(changes: DataFrame, columns: Sequence[str] = CHANGE_COLUMNS) -> DataFrame:
    """One row per change_id: its first delivery (earliest ``received_at``), with the ``columns`` asked for.

    Deliveries of one change agree in every other column; taking the minimum
    of a struct led by ``received_at`` picks the first delivery whole and
    deterministically.  Grouping by change id shuffles no hot key.  Few changes come
    twice, so the rows are shuffled first: combining them before would sort whole
    input files for next to nothing.
    """
    rest = [c for c in CHANGE_COLUMNS if c in columns and c not in ("change_id", "received_at")]
    first = F.min(F.struct("received_at", *rest)).alias("d")
    grouped = changes.select("change_id", "received_at", *rest).repartition("change_id").groupBy("change_id").agg(first)
    return grouped.select("change_id", *[F.col(f"d.{c}").alias(c) for c in CHANGE_COLUMNS if c in columns and c != "change_id"])


def is_busy(changes: DataFrame) -> Column:
    """Condition that holds for the few customers too busy for one task, and for rows without a customer.

    One pass over the ids finds every customer above ``BUSY_SHARE``; a less busy one
    that comes along does no harm.
    """
    found = changes.stat.freqItems(["customerID"], BUSY_SHARE).first()[0] or []
    return F.col("customerID").isNull() | F.col("customerID").isin([c for c in found if c is not None])


def last_state(attributes: Sequence[str] = RAW_ATTRIBUTES) -> Column:
    """Aggregate: the last change of a group, with the ``attributes`` asked for of its first delivery."""
    return F.max(F.struct(*ORDER, (-F.unix_micros("received_at")).alias("_earliest"), "op", *attributes))


def latest_changes(changes: DataFrame, before: datetime | Column | None = None) -> DataFrame:
    """Each customer's last change (optionally among those strictly before an instant).

    Returns customerID, op, change_id, changed_at and the 20 attributes of the
    change's first delivery.  Deliveries of one change agree on its customer and
    time, so one aggregate per customer finds both the last change and its first
    delivery; arrival order does not matter.
    """
    rows = changes
    if before is not None:
        rows = rows.filter(F.col("changed_at") < (instant_literal(before) if isinstance(before, datetime) else before))
    grouped = rows.groupBy("customerID").agg(last_state().alias("s"))
    return grouped.select(
        "customerID",
        F.col("s.op").alias("op"),
        F.col("s.change_id").alias("change_id"),
        F.col("s.changed_at").alias("changed_at"),
        *[F.col(f"s.{a}").alias(a) for a in RAW_ATTRIBUTES],
    )


def current_subscribers(changes: DataFrame) -> DataFrame:
    """Each subscriber's latest raw record; customers whose last change is a delete are absent."""
    last = latest_changes(changes)
    return last.filter(F.col("op") != "delete").select(
        "customerID",
        *RAW_ATTRIBUTES,
        F.col("change_id").alias("last_change_id"),
        F.col("changed_at").alias("last_changed_at"),
    )


def raw_table_at(changes: DataFrame, instant: datetime) -> DataFrame:
    """The raw subscriber table as it stood at an instant, rebuilt from the feed."""
    last = latest_changes(changes, before=instant)
    return last.filter(F.col("op") != "delete").select("customerID", *RAW_ATTRIBUTES)


def subscriber_history(changes: DataFrame, bucket: str = "hour") -> DataFrame:
    """Every non-delete version of each subscriber with its validity interval (type-2 history).

    ``valid_to`` is the time of the same customer's next change of any kind, so a
    delete closes the version before it and opens none.
    """
    # The lookup runs on three columns alone; its result joins back on change_id,
    # by which the deduplicated rows are already partitioned.
    def keys(rows: DataFrame) -> DataFrame:
        return deduplicate_changes(rows, ("customerID", "changed_at"))

    with_next = beside(changes, keys, F.col("changed_at"), "valid_to", "next", bucket).select("change_id", "valid_to")
    versions = deduplicate_changes(changes).filter(F.col("op") != "delete").join(with_next, "change_id", "left")
    return versions.select(
        "change_id",
        "customerID",
        *RAW_ATTRIBUTES,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def refresh_history(history: DataFrame, landed: DataFrame, new_changes: DataFrame, bucket: str = "hour") -> DataFrame:
    """The history after new changes arrive, rebuilding only the customers they touch.

    ``landed`` holds every change received so far (new ones included), so a
    touched customer's versions are recomputed whole: the open version is
    closed by the new change, a late change splits the version it falls into,
    and a delete ends the version before it.  Other customers' rows are kept.
    """
    touched = new_changes.select("customerID").distinct()
    kept = history.join(touched, "customerID", "left_anti").select(*history.columns)
    rebuilt = subscriber_history(landed.join(touched, "customerID", "left_semi"), bucket)
    return kept.unionByName(rebuilt.select(*history.columns))


def churned_flag(c: Column | str = "Churn") -> Column:
    """Churn text trimmed and lower-cased equals ``yes`` (NULL is false)."""
    return yes_flag(c)


def beside(
    changes: DataFrame,
    rows: Callable[[DataFrame], DataFrame],
    value: Column,
    name: str,
    direction: str = "previous",
    bucket: str = "hour",
    busy: Column | None = None,
) -> DataFrame:
    """``rows`` of the changes with ``name``: ``value`` of the same customer's previous or next row.

    Most customers' rows fit in one window; only ``busy`` ones (see ``is_busy``)
    need the neighbour lookup, which shuffles rows several times.
    """
    busy = is_busy(changes) if busy is None else busy
    step = F.lag if direction == "previous" else F.lead
    most = rows(changes.filter(~busy)).withColumn(name, step(value).over(Window.partitionBy("customerID").orderBy(*ORDER)))
    rest = neighbour(
        rows(changes.filter(busy)),
        key="customerID",
        order=ORDER,
        bucket=time_bucket("changed_at", bucket),
        value=value,
        name=name,
        direction=direction,
    )
    return most.unionByName(rest)


def with_previous_state(changes: DataFrame, bucket: str = "hour", busy: Column | None = None, unique: bool = False) -> DataFrame:
    """Non-delete changes (deduplicated, unless ``unique`` already) with the churn flag and contract of the previous non-delete change.

    Holds ``churned``, ``contract_norm``, ``prev_churned``, ``prev_contract`` and what
    the reports on them show; the ``prev_`` columns are NULL for a customer's first
    non-delete change.
    """
    value = F.struct(F.col("churned").alias("churned"), F.col("contract_norm").alias("contract"))
    rows = _live_states if unique else _first_live_states
    return (
        beside(changes, rows, value, "_prev", bucket=bucket, busy=busy)
        .withColumn("prev_churned", F.col("_prev.churned"))
        .withColumn("prev_contract", F.col("_prev.contract"))
        .withColumn("has_prev", F.col("_prev").isNotNull())
        .drop("_prev")
    )


def _first_live_states(changes: DataFrame) -> DataFrame:
    return _live_states(deduplicate_changes(changes, STATE_COLUMNS))


def _live_states(changes: DataFrame) -> DataFrame:
    """Non-delete changes with their churn flag, contract, tenure and charge."""
    return changes.filter(F.col("op") != "delete").select(
        "change_id", "customerID", "changed_at", "tenure", "MonthlyCharges", churned_flag().alias("churned"), norm("Contract").alias("contract_norm")
    )


TRANSITION_COLUMNS = ("change_id", "customerID", "churned_at", "tenure", "contract_type", "monthly_charges")


def is_transition() -> Column:
    """The churn flag turns from no to yes (over ``with_previous_state``)."""
    return F.col("churned") & F.col("has_prev") & ~F.col("prev_churned")


def is_reactivation() -> Column:
    """The churn flag turns from yes back to no (over ``with_previous_state``)."""
    return ~F.col("churned") & F.col("has_prev") & F.col("prev_churned")


def transitions_from(prev_state: DataFrame) -> DataFrame:
    """Churn transitions among changes annotated by ``with_previous_state``."""
    return prev_state.filter(is_transition()).select(
        "change_id",
        "customerID",
        F.col("changed_at").alias("churned_at"),
        "tenure",
        F.col("contract_norm").alias("contract_type"),
        F.col("MonthlyCharges").alias("monthly_charges"),
    )


def churn_transitions(changes: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each change where a subscriber's churn flag turns from no to yes (deletes skipped)."""
    return transitions_from(with_previous_state(changes, bucket))


def contract_switches_from(prev_state: DataFrame) -> DataFrame:
    """Changes whose normalized contract differs from the previous non-delete change's."""
    return prev_state.filter(
        F.col("prev_contract").isNotNull()
        & F.col("contract_norm").isNotNull()
        & (F.col("prev_contract") != F.col("contract_norm"))
    )


VALIDATION_RULES = ("unknown_op", "received_before_changed", "tenure_out_of_range", "malformed_total_charges")


def change_rule_failures(changes: DataFrame) -> list[tuple[str, Column]]:
    """(reason, condition) for each delivery rule; conditions are never NULL."""
    live = ~F.col("op").eqNullSafe("delete")
    tenure = F.col("tenure")
    return [
        ("unknown_op", ~F.coalesce(F.col("op").isin(*OPS), F.lit(False))),
        ("received_before_changed", F.coalesce(F.col("received_at") < F.col("changed_at"), F.lit(False))),
        ("tenure_out_of_range", F.coalesce(live & (tenure.isNull() | ~tenure.between(0, 120)), F.lit(False))),
        ("malformed_total_charges", F.coalesce(live & is_malformed_number("TotalCharges"), F.lit(False))),
    ]


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Deliveries that fail a rule, whole and without exact repeats, with their ``reasons``."""
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for reason, cond in change_rule_failures(changes)]))
    return changes.withColumn("reasons", reasons).where(F.size("reasons") > 0).distinct()


def validate_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct (change_id, received_at, reason) for each failed delivery rule."""
    return reasons_of(invalid_changes(changes))


def reasons_of(invalid: DataFrame) -> DataFrame:
    """One row per distinct (change_id, received_at, reason) of invalid deliveries."""
    return invalid.select("change_id", "received_at", F.explode("reasons").alias("reason")).distinct()


def valid_changes(changes: DataFrame) -> DataFrame:
    """Deliveries that pass every rule."""
    bad = F.lit(False)
    for _, cond in change_rule_failures(changes):
        bad = bad | cond
    return changes.filter(~bad)
