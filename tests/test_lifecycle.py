"""Tables over several runs: merges that reports leave alone, old versions, stopped loads, database sources."""

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader

from churnwise.operators.changes import deduplicate_changes
from churnwise.operators.cleaning import quarantine_subscribers, stage_subscribers
from churnwise.operators.extract_changes import compared_customers
from churnwise.plans import feed, marts, nightly
from churnwise.plans.incremental import LandingTable
from churnwise.plans.publish import Publisher, remove_old_versions, stored_versions
from tests.conftest import data_dir
from tests.fixtures import golden_rows, raw_frame, variant
from tests.test_operations import same_rows


def test_reports_leave_the_merged_dimension_alone(spark):
    folder = data_dir("sf0.001")
    nightly.nightly_update_job(spark, folder)
    merged = sorted(map(tuple, feed.merge_changes_into_dimension_job(spark, folder).collect()), key=str)
    for report in (marts.churn_by_segment_report_job, marts.service_adoption_report_job, marts.revenue_summary_report_job, marts.publish_marts_job):
        report(spark, folder).collect()
    assert sorted(map(tuple, spark.table("live_marts.dim_customers").collect()), key=str) == merged
    erased = feed.erased_customers_still_in_extract_job(spark, folder)
    assert spark.table("live_marts.dim_customers").join(erased, erased["customerID"] == spark.table("live_marts.dim_customers")["customer_id"]).isEmpty()
    again = feed.merge_changes_into_dimension_job(spark, folder)
    assert sorted(map(tuple, again.collect()), key=str) == merged  # updated_at included


def test_refresh_reads_a_stale_dimension(spark, scratch):
    raw = marts.raw_subscribers(spark, data_dir("sf0.001"))
    raw.limit(40).write.parquet(f"{scratch}/subscribers.parquet")
    before = marts.refresh_reports_from_dimension_job(spark, scratch).first()["total_customers"]
    raw.limit(3).write.mode("append").parquet(f"{scratch}/subscribers.parquet")
    assert marts.refresh_reports_from_dimension_job(spark, scratch).first()["total_customers"] == before
    assert marts.revenue_summary_report_job(spark, scratch).first()["total_customers"] == before + 3


def test_old_versions_go_and_current_ones_stay(spark, scratch):
    pub = Publisher(spark, "dev", "kept", location_root=f"{scratch}/wh")
    for n in (3, 4, 5):
        table = pub.publish_extra_table("marts", "numbers", spark.range(n))
    for keep, left in [(5, 3), (1, 2), (0, 1), (0, 1)]:
        remove_old_versions(spark, keep)
        assert stored_versions(spark, "kept_marts.numbers") == left
    assert table.count() == 5
    found = marts.remove_old_table_versions_job(spark, data_dir("sf0.001")).collect()
    assert len(found) == 5 and {r["stored_versions"] for r in found} == {1}


def test_load_runs_again_after_a_half_written_mark(spark, scratch):
    changes = feed.change_feed(spark, data_dir("sf0.001"))
    landing = LandingTable(spark, f"{scratch}/landing")
    landing.load(changes, datetime(2024, 9, 1, tzinfo=timezone.utc))
    spark.range(0).write.json(f"{scratch}/landing/marks/run=2")  # what a stop leaves behind: a folder without a mark
    landing.load(changes, datetime(2030, 1, 1, tzinfo=timezone.utc))
    assert landing.committed_runs() == [1, 2]
    assert same_rows(landing.read(), deduplicate_changes(changes))


def test_database_import_reads_every_row_once(spark, monkeypatch):
    rows, asked = marts.raw_subscribers(spark, data_dir("odd")), {}

    def jdbc(reader, url, table, predicates, properties):  # stands in for a database, which tests have none of
        asked.update(url=url, table=table, parts=len(predicates), properties=properties)
        return reduce(DataFrame.unionByName, [rows.where(p) for p in predicates])

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc)
    got = marts.import_subscribers_from_database(spark, "jdbc:example:crm", "subscribers", ["customerID < '5'", "tenure > 10"], {"fetchsize": "10000"})
    assert same_rows(got, rows)
    assert asked == {"url": "jdbc:example:crm", "table": "subscribers", "parts": 3, "properties": {"fetchsize": "10000"}}


def test_total_charges_too_large_to_type_are_set_aside(spark):
    base = golden_rows()[0]
    raw = raw_frame(spark, [base, variant(base, customerID="G0", TotalCharges="123456789012.5")])
    assert [tuple(r) for r in quarantine_subscribers(raw).collect()] == [("G0", "123456789012.5", "total_charges_too_large")]
    assert stage_subscribers(raw).count() == 1


def test_extract_changes_lead_to_the_extract(spark):
    folder = data_dir("odd")
    changes, raw = feed.change_feed(spark, folder), marts.raw_subscribers(spark, folder)
    feed.changes_from_extract_job(spark, folder)
    found, aside = spark.table("analytics_staging.extract_changes"), spark.table("analytics_staging.extract_set_aside")
    after = changes.unionByName(found)
    left = compared_customers(raw, after)
    assert found.count() > 0 and left.where("op IS NOT NULL").isEmpty()
    assert same_rows(left.where("reason IS NOT NULL").select("customerID", "reason"), aside)
