from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from churnwise.operators.changes import churn_transitions
from churnwise.operators.early_warning import churn_early_warning, months_from
from churnwise.plans.feed import change_feed
from churnwise.schema import CHANGE_COLUMNS
from tests.conftest import data_dir

X = datetime(2025, 10, 1, tzinfo=timezone.utc)


def test_months_are_calendar_months():
    assert months_from(datetime(2025, 1, 31, 5), 1) == datetime(2025, 2, 28, 5, tzinfo=timezone.utc)
    assert months_from(X, -12) == datetime(2024, 10, 1, tzinfo=timezone.utc)


def customer_months(spark):
    """A made-up feed: customers on monthly contracts leave, those on two-year contracts stay."""
    rows = []
    for n in range(240):
        start, monthly = datetime(2024, 6, 1, tzinfo=timezone.utc) + timedelta(days=n % 20), n % 2 == 0
        contract = "Month-to-month" if monthly else "Two year"
        rows.append((2 * n, f"c{n}", "insert", start, "No", contract, "N/A" if n % 7 == 0 else "20.00"))
        if monthly and n % 3 == 0:
            rows.append((2 * n + 1, f"c{n}", "update", start + timedelta(days=130 + 2 * n), "Yes", contract, "20.00"))
    made = spark.createDataFrame(rows, "change_id bigint, customerID string, op string, changed_at timestamp, Churn string, Contract string, TotalCharges string")
    types = {f.name: f.dataType for f in change_feed(spark, data_dir("sf0.001")).schema}
    made = made.withColumn("received_at", F.col("changed_at")).withColumn("MonthlyCharges", F.lit(20).cast("decimal(10,2)"))
    return made.select(*[F.col(c).cast(types[c]) if c in made.columns else F.lit(None).cast(types[c]).alias(c) for c in CHANGE_COLUMNS])


def test_likely_leavers_rank_first_and_later_changes_play_no_part(spark):
    feed = customer_months(spark)
    found = {r["customer_id"]: r["churn_probability"] for r in churn_early_warning(feed, X).collect()}
    gone = {r["customerID"] for r in churn_transitions(feed.filter(F.col("changed_at") < F.lit(X))).collect()}
    assert gone and set(found) == {f"c{n}" for n in range(240)} - gone
    assert all(0 <= p <= 1 for p in found.values())
    monthly, long = ([p for c, p in found.items() if int(c[1:]) % 2 == rest] for rest in (0, 1))
    assert min(monthly) > max(long)
    again = {r["customer_id"]: r["churn_probability"] for r in churn_early_warning(feed.filter(F.col("changed_at") < F.lit(X)), X).collect()}
    assert again == found


def test_feed_without_past_customers(spark):
    feed = customer_months(spark)
    assert churn_early_warning(feed.limit(0), X).count() == 0
    first = churn_early_warning(feed, datetime(2024, 6, 5, tzinfo=timezone.utc)).collect()
    assert first and {r["churn_probability"] for r in first} == {0.0}
