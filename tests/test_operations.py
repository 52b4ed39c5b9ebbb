"""Nightly runs, erasure, imports in parts, cross-validation and churn after price changes."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from churnwise.operators import changes as ch
from churnwise.operators.feed import churn_after_price_change
from churnwise.plans import erasure, marts
from churnwise.plans.feed import change_feed
from churnwise.plans.merge import merged_dimension
from churnwise.plans.nightly import nightly_update
from churnwise.plans.publish import Publisher
from churnwise.schema import CHANGE_SCHEMA
from churnwise.sources.files import in_parts
from tests.conftest import data_dir
from tests.test_changes import make_feed


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_nightly_runs_equal_one_merge_of_the_valid_deliveries(spark, scratch):
    folder, pub = data_dir("sf0.001"), Publisher(spark, "nightly", "t", location_root=f"{scratch}/wh")
    for cutoff in (datetime(2024, 9, 1, tzinfo=timezone.utc), datetime(2025, 3, 1, tzinfo=timezone.utc), datetime(2030, 1, 1, tzinfo=timezone.utc)):
        summary = nightly_update(spark, folder, cutoff, pub).collect()
    want = merged_dimension(marts.built_dimension(spark, folder), ch.valid_changes(change_feed(spark, folder)))
    assert same_rows(pub.table("dim_customers").drop("updated_at"), want.drop("updated_at"))
    assert nightly_update(spark, folder, datetime(2030, 1, 1, tzinfo=timezone.utc), pub).collect() == summary


def test_purge_leaves_nothing_to_purge_and_the_current_state_as_it_was(spark):
    feed = spark.createDataFrame(make_feed(), CHANGE_SCHEMA).persist()
    erased = erasure.erased_customers(feed)
    purged = erasure.purged_changes(feed, erased)
    assert 0 < purged.count() < feed.count()
    assert same_rows(erasure.purged_changes(purged, erasure.erased_customers(purged)), purged)
    assert same_rows(ch.current_subscribers(purged), ch.current_subscribers(feed))


def test_few_rows_of_other_customers_are_compared_with_the_erased_ones(spark):
    ids = spark.range(20_000).selectExpr("IF(id % 50 = 7, NULL, concat('c', id)) AS customerID", "id AS change_id")
    erased = spark.range(0, 20_000, 40).selectExpr("concat('c', id) AS erased_id", "id AS erasure_id")
    maybe, others = erasure.possibly_erased(ids, erased, "customerID")
    assert 500 <= maybe.count() < 3000 and maybe.count() + others.count() == 20_000
    assert same_rows(erasure.without_erased(ids, erased, "customerID"), ids.where("customerID IS NULL OR change_id % 40 != 0"))


def test_every_list_of_conditions_imports_the_same_rows(spark):
    raw = marts.raw_subscribers(spark, data_dir("odd"))
    for conditions in ([], ["customerID < '5'"], ["tenure > 10", "tenure > 5 OR gender = 'Male'", "customerID IS NULL"]):
        assert same_rows(in_parts(raw, conditions), raw)


def test_churn_after_price_change_against_brute_force(spark):
    rows, days = make_feed(seed=5), 5
    feed = spark.createDataFrame(rows, CHANGE_SCHEMA)
    names = CHANGE_SCHEMA.fieldNames()
    first = {}
    for row in sorted((dict(zip(names, r, strict=True)) for r in rows), key=lambda r: r["received_at"]):
        first.setdefault(row["change_id"], row)
    end = max(r["changed_at"] for r in first.values())
    customers = {}
    for row in sorted(first.values(), key=lambda r: (r["changed_at"], r["change_id"])):
        if row["op"] != "delete":
            row["left"] = (row["Churn"] or "").lower() == "yes"
            customers.setdefault(row["customerID"], []).append(row)
    want = {}
    for own in customers.values():
        for i, (p, c) in enumerate(zip(own, own[1:], strict=False), 1):
            if p["left"] or c["left"] or c["changed_at"] > end - timedelta(days=days):
                continue
            sign = (c["MonthlyCharges"] > p["MonthlyCharges"]) - (c["MonthlyCharges"] < p["MonthlyCharges"])
            turns = [b["changed_at"] for a, b in zip(own[i:], own[i + 1 :], strict=False) if b["left"] and not a["left"]]
            counts = want.setdefault({1: "increase", -1: "decrease", 0: "unchanged"}[sign], [0, 0])
            counts[0] += 1
            counts[1] += any(t <= c["changed_at"] + timedelta(days=days) for t in turns)
    got = churn_after_price_change(feed, days)
    assert {r[0]: [r[1], r[2]] for r in got.collect()} == want and len(want) >= 2
    assert churn_after_price_change(feed.where(F.lit(False))).isEmpty()
