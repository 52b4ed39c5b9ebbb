"""The quality history against reports on the rebuilt state of single months."""

import datetime as dt

import pytest

from churnwise.operators.changes import raw_table_at
from churnwise.operators.quality import quality_report
from churnwise.plans.feed import change_feed, data_quality_history_job
from churnwise.sources.files import read_quality_rules, table_path
from tests.conftest import data_dir


def test_no_changes_give_no_months(spark, scratch):
    changes = change_feed(spark, data_dir("sf0.001")).limit(0)
    changes.write.parquet(f"{scratch}/subscriber_changes.parquet")
    read_quality_rules(spark, table_path(data_dir("sf0.001"), "quality_rules")).write.parquet(f"{scratch}/quality_rules.parquet")
    assert data_quality_history_job(spark, scratch).isEmpty()
