"""Month closes against the feed as it was known at single closings."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from churnwise.operators.changes import deduplicate_changes, raw_table_at
from churnwise.operators.month_close import month_close_restatements, month_closes
from churnwise.plans.feed import change_feed, month_close_restatements_job
from tests.conftest import data_dir


def at_end(changes, end) -> tuple:
    state = raw_table_at(changes, end).where("NOT lower(trim(Churn)) <=> 'yes'")
    return state.agg(F.count("*"), F.coalesce(F.sum("MonthlyCharges"), F.lit(0))).first()


@pytest.mark.parametrize("grace", [0, 5])
def test_closes_equal_the_feed_as_known_then(spark, grace):
    changes = deduplicate_changes(change_feed(spark, data_dir("odd"))).persist()
    found = sorted(month_close_restatements(changes, month_closes(changes, grace), grace).collect())
    assert sum(r["late_changes"] for r in found) > 0
    for row in (found[0], found[9], found[-2]):
        month = row["month"]
        end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc)
        on_time = F.col("received_at") < F.lit(end + timedelta(days=grace))
        late = changes.where((F.col("changed_at") < F.lit(end)) & ~on_time).count()
        want = (*at_end(changes.where(on_time), end), *at_end(changes, end))
        assert tuple(row)[1:5] == want and row["late_changes"] == late
        assert row["mrr_difference"] == want[3] - want[1]


def test_closed_months_are_stored_once(spark):
    folder = data_dir("sf0.001")
    first = sorted(map(tuple, month_close_restatements_job(spark, folder).collect()))
    assert sorted(map(tuple, month_close_restatements_job(spark, folder).collect())) == first
    assert month_closes(change_feed(spark, folder).limit(0)).isEmpty()
