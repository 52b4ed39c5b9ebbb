"""Results that must not depend on partitioning, reach limits or session settings."""

import datetime as dt

import pytest

from churnwise.operators import analytics, changes, feed
from churnwise.operators.forecast import mrr_forecast
from churnwise.operators.lookalike import lookalike_targets
from churnwise.plans.marts import built_dimension
from churnwise.schema import SUBSCRIBER_SCHEMA
from churnwise.sources.files import read_changes
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def test_sample_does_not_depend_on_partitions(spark):
    dim = built_dimension(spark, data_dir("sf0.001")).cache()
    one = analytics.stratified_sample(dim.coalesce(1), 0.1, seed=5)
    many = analytics.stratified_sample(dim.repartition(7), 0.1, seed=5)
    assert one.count() > 0 and one.exceptAll(many).count() == many.exceptAll(one).count() == 0


def test_profile_of_an_empty_extract_names_every_column(spark):
    rows = analytics.raw_column_profile(spark.createDataFrame([], SUBSCRIBER_SCHEMA)).collect()
    assert len(rows) == 21 and all(r["rows"] == r["nulls"] == r["distinct_values"] == 0 for r in rows)


def test_lookalike_far_from_every_churned_customer(spark):
    rows = [("a", 399, 50.0, 9, False), ("b", 11, 50.0, 0, False), ("c", 10, 50.0, 0, True), ("d", 10, 90.0, 0, True)]
    schema = "customer_id string, tenure_months int, monthly_charges double, total_services_subscribed int, has_churned boolean"
    dim = spark.createDataFrame(rows, schema)
    assert {r.customer_id: r.neighbour_customer_id for r in lookalike_targets(dim).collect()} == {"a": "c", "b": "c"}
    assert lookalike_targets(dim.where("not has_churned")).count() == 0


def test_forecast_of_a_line_is_the_line(spark):
    months = [(dt.date(2024 + m // 12, m % 12 + 1, 1), 1000 + 10 * m) for m in range(20)]
    series = spark.createDataFrame(months, "month date, mrr long")
    assert [float(r.mrr_forecast) for r in mrr_forecast(series).orderBy("month").collect()] == [1200 + 10 * m for m in range(6)]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_time_bound_reaches_the_scan(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        table = read_changes(spark, f"{data_dir('sf0.001')}/subscriber_changes.parquet")
        plan = plan_of(changes.raw_table_at(table, dt.datetime(2025, 1, 1)))
        assert "LessThan(changed_at," in plan.split("PushedFilters: ")[-1].split("ReadSchema")[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_change_counts_read_three_columns_and_the_id(spark):
    table = read_changes(spark, f"{data_dir('sf0.001')}/subscriber_changes.parquet")
    schema = plan_of(feed.top_changing_customers(table)).split("ReadSchema: struct<")[-1].split(">")[0]
    assert {c.split(":")[0] for c in schema.split(",")} == {"change_id", "customerID", "changed_at", "received_at"}
