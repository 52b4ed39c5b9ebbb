"""Publishing, incremental loads and the dimension merge."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from churnwise.operators.changes import deduplicate_changes
from churnwise.operators.cleaning import stage_subscribers
from churnwise.plans import marts
from churnwise.plans.incremental import LandingTable
from churnwise.plans.marts import dimension_from, raw_subscribers
from churnwise.plans.merge import merge_changes_into_dimension
from churnwise.plans.publish import Publisher, layer_database, publication_summary, publish_marts, table_source
from churnwise.sources.files import read_changes, table_path
from tests.conftest import data_dir


def test_layer_database_naming():
    assert layer_database("staging", "prod") == "staging"
    assert layer_database(" marts ", "prod") == "marts"
    assert layer_database("marts", "dev", "analytics") == "analytics_marts"
    assert layer_database(None, "dev", "analytics") == "analytics"


@pytest.mark.parametrize("target", ["dev", "prod"])
def test_publish_round_trip_and_rerun(spark, scratch, target):
    raw = raw_subscribers(spark, data_dir("sf0.001"))
    pub = Publisher(spark, target, "acme", location_root=f"{scratch}/wh")
    first = publish_marts(raw, target, "acme", location_root=f"{scratch}/wh")
    summary = {r["relation"]: r for r in publication_summary(pub, first).collect()}
    assert summary["dim_customers"]["database_name"] == layer_database("marts", target, "acme")
    assert summary["stg_customers"]["kind"] == "view" and summary["dim_customers"]["kind"] == "table"
    n_dim = summary["dim_customers"]["row_count"]
    assert n_dim == summary["stg_customers"]["row_count"] == dimension_from(raw).count()
    assert summary["agg_service_adoption"]["row_count"] == 9 and summary["agg_revenue_summary"]["row_count"] == 1
    publish_marts(raw, target, "acme", location_root=f"{scratch}/wh")
    again = {r["relation"]: r["row_count"] for r in publication_summary(pub, first).collect()}
    assert again == {k: v["row_count"] for k, v in summary.items()}
    assert spark.table(pub.qualified("fct_churn_events")).count() == dimension_from(raw).filter("has_churned").count()


def test_targets_keep_their_own_views(spark, scratch):
    raw = raw_subscribers(spark, data_dir("sf0.001")).limit(50)
    for target, rows in [("prod", raw), ("dev", raw.limit(10))]:
        publish_marts(rows, target, "both", location_root=f"{scratch}/wh")
    names = [Publisher(spark, target, "both").qualified("stg_customers") for target in ("prod", "dev")]
    # Another session of the same application has no temporary views of this one.
    assert [spark.newSession().table(name).count() for name in names] == [50, 10]
    assert spark.table(names[0]).drop("_loaded_at").exceptAll(stage_subscribers(raw).drop("_loaded_at")).count() == 0


def test_failed_write_keeps_the_table_and_its_rerun_replaces_it(spark, scratch):
    pub = Publisher(spark, "dev", "stopped", location_root=f"{scratch}/wh")
    pub.publish_extra_table("marts", "numbers", spark.range(5), source="first")
    with pytest.raises(Exception, match="stop here"):
        pub.publish_extra_table("marts", "numbers", spark.range(9).where(F.when(F.col("id") == 8, F.raise_error(F.lit("stop here")).cast("boolean")).otherwise(True)))
    assert spark.table("stopped_marts.numbers").count() == 5
    assert table_source(spark, "stopped_marts.numbers") == "first"
    table = pub.publish_extra_table("marts", "numbers", spark.table("stopped_marts.numbers").union(spark.range(2)))
    assert table.count() == 7 and table_source(spark, "stopped_marts.numbers") == ""
    assert pub.publish_extra_table("marts", "numbers", spark.range(3).selectExpr("id", "'x' AS name")).columns == ["id", "name"]


def test_reports_read_the_stored_dimension(spark, scratch):
    folder = f"{scratch}/in"
    raw = raw_subscribers(spark, data_dir("sf0.001"))
    raw.limit(40).write.parquet(f"{folder}/subscribers.parquet")
    files = sorted(marts.build_customer_dimension_job(spark, folder).inputFiles())
    for report in (marts.revenue_summary_report_job, marts.churn_by_segment_report_job, marts.refresh_reports_from_dimension_job):
        report(spark, folder).collect()
        assert sorted(spark.table("analytics_marts.dim_customers").inputFiles()) == files
    raw.limit(3).write.mode("append").parquet(f"{folder}/subscribers.parquet")  # a changed extract
    assert marts.revenue_summary_report_job(spark, folder).first()["total_customers"] == 43


def test_incremental_loads_any_cutoffs_and_reruns(spark, scratch):
    feed = read_changes(spark, table_path(data_dir("sf0.001"), "subscriber_changes"))
    landing = LandingTable(spark, f"{scratch}/landing")
    cuts = [datetime(2024, 5, 1, tzinfo=timezone.utc), datetime(2024, 11, 17, tzinfo=timezone.utc)]
    landing.load(feed, cuts[0])
    landing.load(feed, cuts[0])  # rerun with the same cutoff lands nothing new
    # A run that wrote data but stopped before its mark: invisible, then redone.
    feed.limit(5).write.parquet(f"{scratch}/landing/runs/run=3/stopped-attempt")
    landing.load(feed, cuts[1])
    landing.load(feed, datetime(2030, 1, 1, tzinfo=timezone.utc))
    got = landing.read()
    want = deduplicate_changes(feed)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merge_into_dimension_is_idempotent(spark, scratch):
    folder = data_dir("sf0.001")
    raw = raw_subscribers(spark, folder)
    changes = read_changes(spark, table_path(folder, "subscriber_changes"))
    pub = Publisher(spark, "merge", "t", location_root=f"{scratch}/wh")
    pub.publish("dim_customers", dimension_from(raw))
    db = pub.database("dim_customers")
    merged = merge_changes_into_dimension(spark, db, "dim_customers", changes)
    rows = merged.collect()
    feed_ids = {r["customerID"] for r in changes.select("customerID").distinct().collect()}
    ids = [r["customer_id"] for r in rows if r["customer_id"] in feed_ids]
    assert len(ids) == len(set(ids))
    untouched = raw.filter(~F.col("customerID").isin(*feed_ids) | F.col("customerID").isNull())
    assert len(rows) == dimension_from(untouched).count() + len(ids)
    again = merge_changes_into_dimension(spark, db, "dim_customers", changes)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)
