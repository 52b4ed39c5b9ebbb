"""Dirty raw rows: each check is seen to fail, and NULL paths behave as specified."""

import pytest
from pyspark.sql import functions as F

from churnwise.operators import quality
from churnwise.operators.cleaning import quarantine_subscribers, stage_subscribers
from churnwise.operators.dimension import customer_dimension
from churnwise.operators.features import enrich_subscribers
from churnwise.operators.reports import churn_by_segment, revenue_summary, segment_churn
from tests.fixtures import golden_rows, raw_frame, variant

GOLDEN = {r["customerID"]: r for r in golden_rows()}
G5 = GOLDEN["G5"]


def build(spark, rows):
    raw = raw_frame(spark, rows)
    staged = stage_subscribers(raw)
    enriched = enrich_subscribers(staged)
    dim = customer_dimension(enriched)
    return raw, staged, enriched, dim


def one(dim, cid):
    rows = [r for r in dim.collect() if r["customer_id"] == cid]
    assert len(rows) == 1
    return rows[0]


def test_repeated_id_fails_uniqueness_everywhere(spark):
    raw, staged, enriched, dim = build(spark, [G5, G5])
    assert quality.check_unique(raw, "customerID").collect()[0]["occurrences"] == 2
    for df in (staged, enriched, dim):
        assert quality.check_unique(df, "customer_id").count() == 1


def test_null_id_keeps_a_key(spark):
    raw, staged, _, dim = build(spark, [variant(G5, customerID=None)])
    assert quality.check_not_null(staged, "customer_id").count() == 1
    assert dim.first()["customer_sk"] is not None


def test_unknown_gender_fails_accepted_values(spark):
    _, staged, _, _ = build(spark, [variant(G5, customerID="X", gender="other")])
    assert [r["value"] for r in quality.check_accepted_values(staged, "gender", ["male", "female"]).collect()] == ["other"]


def test_no_break_space_is_not_trimmed(spark):
    # A trailing U+00A0 survives staging and fails the accepted-values check.
    _, staged, _, _ = build(spark, [variant(G5, customerID="X", gender="male ")])
    assert quality.check_accepted_values(staged, "gender", ["male", "female"]).count() == 1


def test_null_yes_no_flags_are_false(spark):
    _, _, _, dim = build(spark, [variant(G5, customerID="X", Partner=None, Churn=None)])
    r = one(dim, "X")
    assert r["has_partner"] is False and r["has_churned"] is False


def test_null_internet_means_internet_with_null_type(spark):
    _, _, _, dim = build(spark, [variant(G5, customerID="X", InternetService=None)])
    r = one(dim, "X")
    assert r["has_internet_service"] is True and r["internet_service_type"] is None
    assert r["has_online_security"] is False
    seg = churn_by_segment(dim).filter(F.col("segment_dimension") == "internet_service_type").collect()
    assert [s["segment_value"] for s in seg] == ["none"]


def test_literal_none_and_null_give_two_rows_with_one_key(spark):
    _, _, _, dim = build(spark, [variant(G5, customerID="X", InternetService="None"), GOLDEN["G3"]])
    seg = churn_by_segment(dim).filter(F.col("segment_dimension") == "internet_service_type").collect()
    assert sorted(s["segment_value"] for s in seg) == ["none", "none"]
    assert quality.check_unique(churn_by_segment(dim), "segment_sk").count() == 1


def test_unknown_internet_type_fails_accepted_values(spark):
    _, staged, _, _ = build(spark, [variant(G5, customerID="X", InternetService="Cable")])
    bad = quality.check_accepted_values(staged, "internet_service_type", ["dsl", "fiber optic", None])
    assert [r["value"] for r in bad.collect()] == ["cable"]


@pytest.mark.parametrize("tenure", [None, -1, 121])
def test_odd_tenure_is_loyal(spark, tenure):
    _, staged, _, dim = build(spark, [variant(G5, customerID="X", tenure=tenure)])
    assert one(dim, "X")["tenure_segment"] == "loyal"
    if tenure is None:
        assert quality.check_not_null(staged, "tenure_months").count() == 1
    else:
        assert quality.check_accepted_range(staged, "tenure_months", 0, 120).count() == 1


def test_null_charge_is_premium(spark):
    _, staged, _, dim = build(spark, [variant(G5, customerID="X", MonthlyCharges=None)])
    assert one(dim, "X")["monthly_charges_tier"] == "premium"
    assert quality.check_not_null(staged, "monthly_charges").count() == 1


def test_null_payment_method(spark):
    _, _, _, dim = build(spark, [variant(G5, customerID="X", PaymentMethod=None)])
    r = one(dim, "X")
    assert r["is_auto_pay"] is False and r["churn_risk_score"] == 5
    seg = churn_by_segment(dim).filter(F.col("segment_dimension") == "payment_method").collect()
    assert [s["segment_value"] for s in seg] == [None]


@pytest.mark.parametrize("text", ["abc", "N/A", "1,024.50", "12.34.56"])
def test_malformed_total_is_quarantined(spark, text):
    # Made-up malformed totals, as a source system might deliver them.
    raw, staged, _, _ = build(spark, [variant(G5, customerID="X", TotalCharges=text), GOLDEN["G1"]])
    q = quarantine_subscribers(raw).collect()
    assert [(r["customerID"], r["TotalCharges"], r["reason"]) for r in q] == [("X", text, "malformed_total_charges")]
    assert [r["customer_id"] for r in staged.collect()] == ["G1"]


@pytest.mark.parametrize("text", [" ", "", "  12.50 ", None, "-3", "7"])
def test_blank_or_plain_totals_stage(spark, text):
    _, staged, _, _ = build(spark, [variant(G5, customerID="X", TotalCharges=text)])
    assert staged.count() == 1


def test_results_do_not_depend_on_partitioning(spark):
    _, _, _, dim = build(spark, golden_rows() * 3)
    a = revenue_summary(dim).drop("updated_at").collect()
    b = revenue_summary(dim.repartition(7)).drop("updated_at").collect()
    assert a == b
    s1 = sorted(map(tuple, churn_by_segment(dim).drop("updated_at").collect()), key=str)
    s2 = sorted(map(tuple, churn_by_segment(dim.repartition(5)).drop("updated_at").collect()), key=str)
    assert s1 == s2
