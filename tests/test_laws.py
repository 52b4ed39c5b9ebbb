"""Approximate, sampled and learned results checked against their stated laws."""

import math

import pytest
from pyspark.sql import functions as F

from churnwise.functions.time import utc_day, utc_month
from churnwise.operators import analytics, approx
from churnwise.operators.approx import delivery_delay_seconds
from churnwise.plans.marts import built_dimension
from churnwise.sources.files import read_changes, table_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def dim(spark):
    return built_dimension(spark, data_dir("sf0.01")).cache()


@pytest.fixture(scope="module")
def feed(spark):
    return read_changes(spark, table_path(data_dir("sf0.01"), "subscriber_changes"))


def test_distinct_estimates_within_five_percent(feed):
    exact = {r[0]: r[1] for r in feed.groupBy(utc_month("changed_at")).agg(F.count_distinct("customerID")).collect()}
    got = {r[0]: r[1] for r in approx.approx_active_subscribers_by_month(feed).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact = {r[0]: r[1] for r in feed.groupBy("source_system").agg(F.count_distinct("customerID")).collect()}
    got = {r[0]: r[1] for r in approx.approx_distinct_customers_by_source(feed).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= math.ceil((q + 0.01) * n) and at_or_below >= math.floor((q - 0.01) * n)


def test_charge_quantiles_rank_error(dim):
    groups = {}
    for r in dim.select("contract_type", "monthly_charges").collect():
        if r[1] is not None:
            groups.setdefault(r[0], []).append(r[1])
    for r in approx.approx_charge_quantiles_by_contract(dim).collect():
        values = groups.get(r["contract_type"], [])
        assert r["n"] == len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            assert (r[name] is None) if not values else rank_ok(values, r[name], q)


def test_delay_percentiles_rank_error(feed):
    groups = {}
    for r in feed.select(utc_day("changed_at").alias("d"), delivery_delay_seconds().alias("s")).collect():
        groups.setdefault(r[0], []).append(r[1])
    for r in approx.approx_delivery_delay_percentiles(feed).collect():
        values = groups[r["day"]]
        assert r["n"] == len(values)
        assert rank_ok(values, r["p50_delay_seconds"], 0.5) and rank_ok(values, r["p99_delay_seconds"], 0.99)


def test_heavy_hitters(feed):
    n = feed.count()
    exact = {r[0]: r[1] for r in feed.groupBy("customerID").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_heavy_change_customers(feed).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.005 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_stratified_sample(dim):
    sample = analytics.stratified_sample(dim, 0.01, seed=5)
    again = analytics.stratified_sample(dim, 0.01, seed=5)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    sizes = {r[0]: r[1] for r in dim.groupBy("contract_type").count().collect()}
    kept = {r[0]: r[1] for r in sample.groupBy("contract_type").count().collect()}
    for k, n in sizes.items():
        assert abs(kept.get(k, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    cols = sample.columns
    assert sample.exceptAll(dim.select(*cols)).count() == 0


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))
