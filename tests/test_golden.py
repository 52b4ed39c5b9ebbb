"""Boundary customers with hand-derived features and report values."""

from decimal import Decimal as D

import pytest
from churnwise.operators.cleaning import stage_subscribers
from churnwise.operators.dimension import customer_dimension
from churnwise.operators.features import enrich_subscribers
from churnwise.operators.reports import churn_by_segment, rank_segments, revenue_summary, service_adoption
from tests.fixtures import golden_rows, raw_frame

N = None
FEATURES = {
    # id: tenure segment, tier, household, services, score, label, avg spend, discount
    "G1": ("new", "high", "single", 2, 11, "critical", N, D("770.11")),
    "G2": ("early", "high", "family", 9, 1, "low", D("70.00"), D("0.00")),
    "G3": ("developing", "low", "couple", 1, 2, "low", D("34.99"), D("-34.99")),
    "G4": ("developing", "medium", "single_parent", 1, 3, "medium", D("4.17"), D("319.99")),
    "G5": ("established", "high", "single", 4, 5, "medium", D("65.00"), D("-845.00")),
    "G6": ("established", "premium", "couple", 4, 6, "high", D("90.00"), D("-3240.00")),
    "G7": ("loyal", "high", "single", 4, 8, "high", D("89.99"), D("-3329.63")),
    "G8": ("early", "medium", "single", 2, 9, "critical", D("64.99"), D("64.99")),
}
# id: estimated contract revenue lost, annualised LTV (churned customers only)
FACT = {
    "G1": (D("70.01"), N),
    "G2": (D("840.00"), D("840.00")),
    "G4": (D("840.00"), D("50.00")),
    "G7": (D("89.99"), D("1079.88")),
}


@pytest.fixture(scope="module")
def dim(spark):
    raw = raw_frame(spark, golden_rows())
    return customer_dimension(enrich_subscribers(stage_subscribers(raw))).cache()


def test_features(dim):
    got = {
        r["customer_id"]: (
            r["tenure_segment"], r["monthly_charges_tier"], r["household_type"], r["total_services_subscribed"],
            r["churn_risk_score"], r["churn_risk_label"], r["avg_monthly_spend"], r["implied_annual_discount"],
        )
        for r in dim.collect()
    }
    assert got == FEATURES


def test_revenue_summary(dim):
    row = revenue_summary(dim).drop("updated_at").first()
    assert tuple(row) == (
        8, 4, 4, D("519.98"), D("254.98"), D("265.00"), D("154.99"), D("60.79"), D("1566.79"), D("1354.88"),
        D("1778.69"), D("50.00"), D("22.8"), D("21.3"), D("2.1930"),
    )


def test_service_report(dim):
    rows = {r["service_name"]: tuple(r)[1:9] for r in service_adoption(dim).collect()}
    assert len(rows) == 9
    assert rows["multiple_lines"] == (8, 3, D("37.50"), D("66.67"), D("25.00"), D("41.67"), D("75.00"), D("65.00"))
    assert rows["online_security"] == (8, 2, D("25.00"), D("50.00"), D("50.00"), D("0.00"), D("80.00"), D("60.00"))


def test_segment_report(dim):
    seg = rank_segments(churn_by_segment(dim)).collect()
    assert len(seg) == 23
    contracts = [(r["segment_value"], r["churn_rate_pct"]) for r in seg if r["segment_dimension"] == "contract_type"]
    assert contracts == [("one year", D("100.00")), ("two year", D("50.00")), ("month-to-month", D("40.00"))]
    null_rates = {(r["segment_dimension"], r["segment_value"]) for r in seg if r["churn_rate_pct"] is None}
    assert null_rates == {
        ("tenure_segment", "established"),
        ("internet_service_type", "none"),
        ("monthly_charges_tier", "low"),
        ("monthly_charges_tier", "premium"),
        ("payment_method", "bank transfer (automatic)"),
    }
    for r in seg:
        if r["churn_rate_pct"] is None:
            assert r["churned_customers"] is None and r["retained_customers"] is None and r["retention_rate_pct"] is None


def test_thresholds_are_parameters(spark):
    from churnwise.config import ChurnConfig
    from churnwise.plans.marts import churn_risk_scores

    staged = stage_subscribers(raw_frame(spark, golden_rows()))
    base = {r["customer_id"]: r["churn_risk_score"] for r in churn_risk_scores(staged).collect()}
    # G2 has tenure 12 and a charge of exactly 70: raising T to 13 adds 2, lowering H to 69 adds 2.
    moved = {r["customer_id"]: r["churn_risk_score"] for r in churn_risk_scores(staged, ChurnConfig(D("69"), 13)).collect()}
    assert moved["G2"] == base["G2"] + 4
    higher_h = {r["customer_id"]: r["churn_risk_score"] for r in churn_risk_scores(staged, ChurnConfig(D("1000"), 12)).collect()}
    assert all(higher_h[k] <= base[k] for k in base)
