"""Segment comparisons and rolling activity against plain computations."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnwise.operators import activity
from churnwise.operators.activity import daily_sketches, merged_sketches, rolling_active_subscribers
from churnwise.plans.feed import change_feed
from churnwise.plans.marts import built_dimension
from churnwise.plans.reports import rolling_active_subscribers_job
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def dim(spark):
    return built_dimension(spark, data_dir("odd")).persist()


def test_rolling_activity_is_close_and_the_same_in_several_runs(spark):
    folder = data_dir("sf0.01")
    changes = change_feed(spark, folder)
    seen = defaultdict(set)
    for day, customer in changes.selectExpr("to_date(changed_at)", "customerID").distinct().collect():
        seen[day].add(customer)
    found = {(r["day"], r["days"]): r["customers_estimate"] for r in rolling_active_subscribers_job(spark, folder).collect()}
    assert len(found) == 3 * ((max(seen) - min(seen)).days + 1)
    for (day, days), estimate in found.items():
        exact = len(set().union(*(seen.get(day - timedelta(days=i), ()) for i in range(days))))
        assert abs(estimate - exact) <= 0.05 * exact
    parts = [changes.where(F.col("change_id") % 3 == i) for i in range(3)]
    sketches = daily_sketches(parts[0])
    for part in parts[1:]:
        sketches = merged_sketches(sketches, daily_sketches(part))
    assert {(r["day"], r["days"]): r["customers_estimate"] for r in rolling_active_subscribers(sketches).collect()} == found
    assert {(r["day"], r["days"]): r["customers_estimate"] for r in rolling_active_subscribers_job(spark, folder).collect()} == found


def test_full_sketches_give_one_estimate_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(activity, "SKETCH_BITS", 6)
    changes = spark.range(9_000).selectExpr("'c' || id % 3000 AS customerID", "timestamp_seconds(id % 10 * 86400) AS changed_at", "id")
    whole = sorted(map(tuple, rolling_active_subscribers(daily_sketches(changes), (1, 4)).collect()))
    parts = [daily_sketches(changes.where(f"id % 7 {sign} 2")) for sign in ("<=", ">")]
    assert sorted(map(tuple, rolling_active_subscribers(merged_sketches(*parts[::-1]), (1, 4)).collect())) == whole
