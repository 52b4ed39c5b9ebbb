"""Jobs over the change feed shuffle only the columns they need, once for most customers."""

import contextlib
import datetime as dt
import io
import re

import pytest
from pyspark.sql import functions as F

from churnwise.functions.time import micros_of
from churnwise.operators import changes as ch
from churnwise.operators import feed, snapshots
from churnwise.operators.change_dates import churn_change_dates
from churnwise.operators.early_warning import active_customers
from churnwise.operators.extract_changes import compared_customers
from churnwise.operators.history import monthly_mrr_series, risk_label_migration
from churnwise.operators.month_close import month_closes
from churnwise.schema import CHANGE_COLUMNS, CHANGE_SCHEMA, RAW_ATTRIBUTES
from churnwise.streaming.feed_streams import HISTORY_SCHEMA


@pytest.fixture(scope="module")
def table(spark):
    """Changes made up for the test: one customer has half of them, 300 share the rest."""
    rows = []
    for i in range(3000):
        at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=5 * i)
        row = dict.fromkeys(CHANGE_COLUMNS) | {"change_id": i, "customerID": "busy" if i % 2 else f"c{i % 300}", "op": "update", "changed_at": at}
        rows.append(tuple((row | {"received_at": at, "source_system": "crm", "Churn": "Yes" if i % 7 < 3 else "No", "Contract": "One year"})[c] for c in CHANGE_COLUMNS))
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


@pytest.fixture
def stored(table, scratch):
    table.write.parquet(f"{scratch}/changes")
    return table.sparkSession.read.schema(CHANGE_SCHEMA).parquet(f"{scratch}/changes")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def columns_read(df) -> set[str]:
    return {c.split(":")[0] for s in re.findall(r"ReadSchema: struct<(.*)>", plan(df)) for c in s.split(",")}


@pytest.mark.parametrize("job", [ch.churn_transitions, feed.contract_switches, feed.monthly_churn_movements, feed.churn_first, monthly_mrr_series, month_closes])
def test_reports_leave_unneeded_columns_behind(stored, job):
    read = columns_read(job(stored))
    assert "customerID" in read and not read & {"PaymentMethod", "TotalCharges", "gender", "StreamingTV"}


def test_stream_history_keeps_what_events_need():
    assert set(HISTORY_SCHEMA.names) == {"change_id", "received_at", *ch.STATE_COLUMNS}


def test_deduplication_sorts_nothing_before_the_shuffle(stored):
    steps = re.findall(r"^\(\d+\) (\w+)", plan(ch.deduplicate_changes(stored)), re.MULTILINE)
    assert steps.index("Exchange") < steps.index("Sort")


def test_next_version_is_looked_up_on_three_columns(stored):
    wide = [s for s in re.findall(r"ReadSchema: struct<(.*)>", plan(ch.subscriber_history(stored))) if "PaymentMethod" in s]
    assert len(wide) == 1


def test_weekly_states_are_built_once(stored):
    wide = [s for s in re.findall(r"ReadSchema: struct<(.*)>", plan(churn_change_dates(stored))) if "PaymentMethod" in s]
    assert len(wide) == 2  # of busy customers and of the others


def test_only_busy_customers_are_told_apart(table):
    found = {r[0] for r in table.filter(ch.is_busy(table)).select("customerID").distinct().collect()}
    assert "busy" in found and len(found) < 250


def test_busy_and_other_customers_get_their_previous_state(table):
    last, want = {}, set()
    for r in table.orderBy("changed_at").collect():
        if r["Churn"] == "Yes" and last.get(r["customerID"]) == "No":
            want.add(r["change_id"])
        last[r["customerID"]] = r["Churn"]
    assert {r["change_id"] for r in ch.churn_transitions(table).collect()} == want


def test_states_of_busy_and_other_customers(table):
    want = {}
    for r in table.orderBy("changed_at").collect():
        want[r["customerID"], r["changed_at"].strftime("%Y-%m")] = r["change_id"]
    got = {(r["customerID"], r["month"].strftime("%Y-%m")): r["change_id"] for r in snapshots.monthly_states(table, ("Churn",)).collect()}
    assert got == want


def test_states_at_several_instants(table):
    instants = [dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc), dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)]
    got = {(r["at"], r["customerID"]): r["change_id"] for r in snapshots.states_at(table, instants, ("Churn",)).withColumn("at", F.unix_micros("at")).collect()}
    want = {}
    for r in table.select("change_id", "customerID", F.unix_micros("changed_at").alias("t")).orderBy("t").collect():
        want |= {(micros_of(i), r["customerID"]): r["change_id"] for i in instants if r["t"] < micros_of(i)}
    assert got == want


def shuffled_first(df) -> bool:
    """Whether some scan's rows go to a shuffle before anything sorts or combines them."""
    steps = re.findall(r"^\(\d+\) (\w+)", plan(df), re.MULTILINE)
    after = [next(s for s in steps[i:] if s in ("Exchange", "Sort", "SortAggregate", "HashAggregate")) for i, s in enumerate(steps) if s == "Scan"]
    return "Exchange" in after


def test_whole_rows_are_shuffled_before_they_are_sorted(stored):
    assert shuffled_first(risk_label_migration(stored, dt.datetime(2024, 6, 1), dt.datetime(2025, 1, 1)))
    extract = stored.select("customerID", *RAW_ATTRIBUTES)
    assert shuffled_first(compared_customers(extract, stored))


def test_customers_at_all_learning_dates_come_from_one_pass(stored):
    dates = [dt.datetime(2024, month, 1) for month in (3, 6, 9, 12)]
    wide = [s for s in re.findall(r"ReadSchema: struct<(.*)>", plan(active_customers(stored, dates))) if "PaymentMethod" in s]
    assert len(wide) == 2  # of busy customers and of the others
