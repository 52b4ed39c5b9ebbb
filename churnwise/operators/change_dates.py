"""Weeks in which a segment's churn rate moved to a new level."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.config import SEGMENT_DIMENSIONS
from churnwise.functions.time import MICROS_PER_DAY, utc_week
from churnwise.operators.changes import churn_transitions
from churnwise.operators.history import dimension_of_states
from churnwise.operators.snapshots import period_states

PENALTY = 10.0  # by how much another run must improve the fit
SEGMENT = ("segment_dimension", "segment_value")
RUNS_SCHEMA = "segment_dimension string, segment_value string, first_week date, weeks bigint, active_weeks bigint, churned bigint, weekly_churn_rate double"
MONDAY = datetime(1970, 1, 5, tzinfo=timezone.utc)


def level_starts(active: np.ndarray, churned: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where the runs of the best cut begin, each run having one churn rate.

    The best cut of the first weeks extends one of a shorter stretch.  A start that
    is already no better than the whole at some week never wins later and is dropped.
    """
    gone, stayed = np.r_[0, np.cumsum(churned)], np.r_[0, np.cumsum(active - churned)]
    best, came_from = np.zeros(len(active) + 1), np.zeros(len(active) + 1, int)
    starts = np.array([0])
    for end in range(1, len(active) + 1):
        left, kept = gone[end] - gone[starts], stayed[end] - stayed[starts]
        total = left + kept
        with np.errstate(divide="ignore", invalid="ignore"):
            misfit = -np.where(left > 0, left * np.log(left / total), 0.0) - np.where(kept > 0, kept * np.log(kept / total), 0.0)
        cost = best[starts] + misfit
        winner = cost.argmin()
        best[end], came_from[end] = cost[winner] + penalty, starts[winner]
        starts = np.append(starts[cost <= best[end] + 1e-9], end)
    found, end = [], len(active)
    while end:
        end = int(came_from[end])
        found.append(end)
    return found[::-1]


def weekly_churn(changes: DataFrame) -> DataFrame | None:
    """Per segment value and week: by how much its active customers grow and how many of them churn; None without whole weeks.

    Active customers are those at the start of a week.  A state therefore counts
    from the week after its change up to the week of the customer's next one.
    """
    span = changes.agg(F.min(F.unix_micros("changed_at")), F.max(F.unix_micros("changed_at"))).first()
    if span[0] is None:
        return None
    week, offset = 7 * MICROS_PER_DAY, int(MONDAY.timestamp()) * 1_000_000
    first, last = -((offset - span[0]) // week), (span[1] + 1 - offset) // week - 1
    if last < first:
        return None
    first, last = ((MONDAY + timedelta(weeks=n)).date() for n in (first, last))
    states = dimension_of_states(period_states(changes, "week", utc_week("changed_at")), keep=("week", "next_week")).where("NOT has_churned")
    values = [F.struct(F.lit(d).alias(SEGMENT[0]), F.col(d).cast("string").alias(SEGMENT[1])) for d in SEGMENT_DIMENSIONS]
    left = churn_transitions(changes).groupBy(F.col("customerID").alias("customer_id")).agg(F.collect_set(utc_week("churned_at")).alias("left"))

    def move(week: Column, active: int, churned: int) -> Column:
        return F.struct(week.alias("week"), F.lit(active).alias("active"), F.lit(churned).alias("churned"))

    def held(week: Column) -> Column:
        return (F.col("week") < week) & (F.col("next_week").isNull() | (week <= F.col("next_week"))) & (week >= F.lit(first))

    # One pass over the states: each comes in, goes out and may hold weeks in which its customer left.
    edges = [move(F.greatest(F.date_add(w, 7), F.lit(first)), n, 0) for w, n in (("week", 1), ("next_week", -1))]
    edges[1] = F.when(F.col("next_week").isNotNull(), edges[1])
    gone = F.transform(F.filter(F.coalesce("left", F.array().cast("array<date>")), held), lambda week: move(week, 0, 1))
    moves = states.join(left, "customer_id", "left").select(F.array(*values).alias("values"), F.inline(F.concat(F.array_compact(F.array(*edges)), gone)))
    rows = moves.where(F.col("week") <= F.lit(last)).select("week", "active", "churned", F.inline("values"))
    weeks = rows.groupBy(*SEGMENT, "week").agg(F.sum("active").alias("active"), F.sum("churned").alias("churned"))
    return weeks.withColumn("last", F.lit(last))


def _runs(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
    for batch in batches:
        out = []
        for name, value, last, weeks in batch.itertuples(index=False):
            found = pd.DataFrame([w.asDict() if hasattr(w, "asDict") else dict(w) for w in weeks]).set_index("week").sort_index()
            found = found.reindex([d.date() for d in pd.date_range(found.index[0], last, freq="7D")], fill_value=0)
            found["active"] = found["active"].cumsum()
            found = found[found["active"] > 0]
            starts = level_starts(found["active"].to_numpy(), found["churned"].to_numpy())
            for start, end in zip(starts, [*starts[1:], len(found)], strict=True):
                active, churned = found.iloc[start:end].sum()
                out.append((name, value, found.index[start], end - start, active, churned, churned / active))
        if out:
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RUNS_SCHEMA.split(", ")])


def churn_change_dates(changes: DataFrame) -> DataFrame:
    """Runs of weeks in which each segment's churn rate kept one level; a new run begins where it shifted.

    The search works on one row per segment and week, however many customers there are.
    """
    weeks = weekly_churn(changes)
    if weeks is None:
        return changes.sparkSession.createDataFrame([], RUNS_SCHEMA)
    series = weeks.groupBy(*SEGMENT, "last").agg(F.collect_list(F.struct("week", "active", "churned")).alias("weeks"))
    return series.mapInPandas(_runs, RUNS_SCHEMA)
