"""Physical plans: shuffles only where grouping needs them, single scans, pushdown and no Python."""

import contextlib
import io
import re

import pytest

from churnwise.operators import changes as ch
from churnwise.operators.cleaning import stage_subscribers
from churnwise.operators.dimension import customer_dimension
from churnwise.operators.features import enrich_subscribers
from churnwise.operators.reports import churn_by_segment, revenue_summary, service_adoption
from churnwise.plans.marts import raw_subscribers
from churnwise.plans.publish import Publisher
from churnwise.sources.files import read_changes, table_path
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def raw(spark):
    return raw_subscribers(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def stored_dim(spark, raw):
    pub = Publisher(spark, "plans", "p")
    return pub.publish("dim_customers", customer_dimension(enrich_subscribers(stage_subscribers(raw))))


def test_reports_scan_the_dimension_once(stored_dim):
    for df in (churn_by_segment(stored_dim), service_adoption(stored_dim), revenue_summary(stored_dim)):
        p = plan(df)
        assert len(re.findall(r"^\(\d+\) Scan parquet", p, re.MULTILINE)) == 1
        assert len(re.findall(r"^\(\d+\) Exchange", p, re.MULTILINE)) <= 1


def test_service_report_prunes_columns(stored_dim):
    p = plan(service_adoption(stored_dim))
    read = [line for line in p.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "customer_sk" not in read and "gender" not in read and "has_streaming_tv" in read


def test_latest_state_combines_before_the_shuffle(spark):
    feed = read_changes(spark, table_path(data_dir("sf0.001"), "subscriber_changes"))
    p = plan(ch.latest_changes(feed))
    assert "partial_max" in p or "partial_min" in p


def test_no_python_in_job_plans(spark, raw, stored_dim):
    feed = read_changes(spark, table_path(data_dir("sf0.001"), "subscriber_changes"))
    dfs = [
        churn_by_segment(stored_dim),
        ch.churn_transitions(feed),
        ch.subscriber_history(feed),
        ch.current_subscribers(feed),
        ch.validate_changes(feed),
    ]
    for df in dfs:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p
