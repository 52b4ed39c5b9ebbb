"""Identities the reports must satisfy on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from churnwise.operators import analytics, history
from churnwise.operators.reports import (
    churn_by_segment,
    segment_churn,
    service_adoption,
)
from churnwise.plans.marts import built_dimension
from churnwise.sources.files import read_changes, table_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def dim(spark):
    return built_dimension(spark, data_dir("sf0.01")).cache()


@pytest.fixture(scope="module")
def feed(spark):
    return read_changes(spark, table_path(data_dir("sf0.01"), "subscriber_changes"))


def test_breakdowns_sum_to_the_base(dim):
    n = dim.count()
    per_dim = churn_by_segment(dim).groupBy("segment_dimension").agg(F.sum("total_customers").alias("n")).collect()
    assert len(per_dim) == 6 and all(r["n"] == n for r in per_dim)
    assert segment_churn(dim).agg(F.sum("total_customers")).first()[0] == n
    assert all(r[1] == n for r in analytics.churn_cube(dim).groupBy("level").agg(F.sum("customers")).collect())
    assert analytics.churn_by_segment_pairs(dim).agg(F.sum("customers")).first()[0] == n


def test_service_holdings_match_service_counts(dim):
    held = service_adoption(dim).agg(F.sum("customers_with_service")).first()[0]
    assert held == dim.agg(F.sum("total_services_subscribed")).first()[0]
    bundles = analytics.service_bundle_churn(dim).collect()
    assert sum(b["customers"] for b in bundles) == dim.count()


def test_bundle_ones_equal_service_count(dim):
    bad = dim.select(analytics.bundle_code().alias("b"), "total_services_subscribed").filter(
        F.length(F.regexp_replace("b", "0", "")) != F.col("total_services_subscribed")
    )
    assert bad.count() == 0


def test_mrr_movements_explain_the_series(feed):
    series = {r["month"]: r["mrr"] for r in history.monthly_mrr_series(feed).collect()}
    months = sorted(series)
    moves = {r["month"]: r["net_change"] for r in history.mrr_movements(feed).collect()}
    assert sorted(moves) == months[1:]
    for prev, cur in zip(months, months[1:]):
        assert moves[cur] == series[cur] - series[prev]
