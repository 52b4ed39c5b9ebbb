"""Dates at which churn shifted: the search against all cuts, the weekly counts against single weeks."""

from datetime import datetime, time, timedelta, timezone
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from churnwise.operators.change_dates import PENALTY, churn_change_dates, level_starts, weekly_churn
from churnwise.operators.changes import churn_transitions
from churnwise.operators.history import dimension_as_of
from churnwise.plans.feed import change_feed
from tests.conftest import data_dir


def misfit(active, churned, starts) -> float:
    total = 0.0
    for a, b in zip(starts, [*starts[1:], len(active)], strict=True):
        n, c = active[a:b].sum(), churned[a:b].sum()
        total += PENALTY - (c * np.log(c / n) if c else 0) - ((n - c) * np.log(1 - c / n) if n > c else 0)
    return total


def test_search_equals_all_cuts():
    draw = np.random.default_rng(3)
    for _ in range(60):
        active = draw.integers(1, 400, 9)
        churned = draw.binomial(active, np.repeat(draw.uniform(0, 0.4, 3), 3))
        cuts = [[0, *rest] for n in range(9) for rest in combinations(range(1, 9), n)]
        assert misfit(active, churned, level_starts(active, churned)) < min(misfit(active, churned, c) for c in cuts) + 1e-6


def test_planted_shift_is_found():
    active, churned = np.full(80, 1_000), np.r_[np.full(47, 10), np.full(33, 30)]
    assert level_starts(active, churned) == [0, 47]


def test_weekly_counts_equal_single_weeks(spark):
    changes = change_feed(spark, data_dir("sf0.001")).persist()
    weeks = weekly_churn(changes).where("segment_dimension = 'contract_type'").toPandas()
    low, high = (t.replace(tzinfo=timezone.utc) for t in changes.selectExpr("min(changed_at)", "max(changed_at)").first())
    first, last = weeks["week"].min(), weeks["last"].max()
    assert first.weekday() == last.weekday() == 0
    assert timedelta(0) <= datetime.combine(first, time(), timezone.utc) - low < timedelta(weeks=1)
    assert timedelta(weeks=1) <= high - datetime.combine(last, time(), timezone.utc) < timedelta(weeks=2)
    left = churn_transitions(changes).select(F.col("customerID").alias("customer_id"), "churned_at").persist()
    for monday in (first, first + timedelta(weeks=20), last):
        start = datetime.combine(monday, time(), timezone.utc)
        own = dimension_as_of(changes, start).where("NOT has_churned").select("customer_id", "contract_type")
        gone = left.where((F.col("churned_at") >= F.lit(start)) & (F.col("churned_at") < F.lit(start + timedelta(weeks=1)))).select("customer_id", F.lit(1).alias("gone"))
        want = own.join(gone.distinct(), "customer_id", "left").groupBy("contract_type").agg(F.count("*"), F.count("gone")).collect()
        found = weeks[weeks["week"] <= monday].assign(churned=lambda w: w["churned"].where(w["week"] == monday, 0))
        found = found.groupby("segment_value", dropna=False)[["active", "churned"]].sum()
        found = {(None if value != value else value): tuple(row) for value, *row in found[found["active"] > 0].itertuples()}
        assert found == {r[0]: (r[1], r[2]) for r in want}


def test_runs_cover_all_weeks_with_customers(spark):
    changes = change_feed(spark, data_dir("odd"))
    runs = churn_change_dates(changes).toPandas()
    assert np.allclose(runs["weekly_churn_rate"], runs["churned"] / runs["active_weeks"]) and (runs["weeks"] > 0).all()
    assert not runs.duplicated(["segment_dimension", "segment_value", "first_week"]).any()
    assert churn_change_dates(changes.limit(0)).isEmpty()
