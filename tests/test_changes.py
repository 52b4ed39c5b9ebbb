"""Change-feed logic against brute-force Python on an invented feed.

The feed (made up for the test) has a hot customer whose changes span many
time buckets, ties in changed_at, deletes followed by re-inserts, late
deliveries, exact repeats and redeliveries carrying different values.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise.operators import changes as ch
from churnwise.operators.sequence import neighbour, time_bucket
from churnwise.schema import CHANGE_SCHEMA, RAW_ATTRIBUTES

# Naive datetimes are read in the session time zone, which the tests pin to UTC.
T0 = datetime(2024, 1, 1)


def make_feed(seed: int = 3, n_customers: int = 12, n_changes: int = 600):
    rnd = random.Random(seed)
    rows = []
    cid_counter = 1
    for i in range(n_changes):
        hot = rnd.random() < 0.4
        cust = "HOT-0001" if hot else f"C-{rnd.randrange(n_customers):04d}"
        changed = T0 + timedelta(minutes=rnd.randrange(0, 60 * 24 * 90))
        if rnd.random() < 0.05 and rows:
            changed = rows[-1][3]  # tie in changed_at with another change
        op = rnd.choice(["insert", "update", "update", "update", "delete"])
        attrs = {a: None for a in RAW_ATTRIBUTES}
        if op != "delete":
            attrs.update(
                gender=rnd.choice(["Male", "Female", " female ", None]),
                SeniorCitizen=rnd.choice([0, 1, None]),
                tenure=rnd.randrange(-1, 80),
                Contract=rnd.choice(["Month-to-month", "One year", "Two year", "one year ", None]),
                MonthlyCharges=Decimal(rnd.randrange(1800, 11900)) / 100,
                TotalCharges=rnd.choice(["12.50", " ", "N/A", "100"]),
                Churn=rnd.choice(["Yes", "No", "no", None]),
            )
        received = changed + timedelta(seconds=rnd.choice([1, 5, 30, 7200, 86400 * 10]))
        row = [cid_counter, cust, op, changed, received, rnd.choice(["crm", "billing"])] + [attrs[a] for a in RAW_ATTRIBUTES]
        cid_counter += 1
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(list(row))  # exact repeat
        if rnd.random() < 0.05 and op != "delete":
            again = list(row)
            again[4] = received + timedelta(hours=3)
            again[-1] = None  # a later redelivery with a different value
            rows.append(again)
    rnd.shuffle(rows)
    return [tuple(r) for r in rows]


@pytest.fixture(scope="module")
def feed_rows():
    return make_feed()


@pytest.fixture(scope="module")
def feed(spark, feed_rows):
    return spark.createDataFrame(feed_rows, CHANGE_SCHEMA).repartition(5)


def first_deliveries(rows):
    best = {}
    for r in rows:
        if r[0] not in best or r[4] < best[r[0]][4]:
            best[r[0]] = r
    return list(best.values())


def by_customer(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        out.setdefault(r[1], []).append(r)
    return out


def test_deduplicate_keeps_first_delivery(feed, feed_rows):
    got = {r["change_id"]: tuple(r) for r in ch.deduplicate_changes(feed).collect()}
    want = {r[0]: r for r in first_deliveries(feed_rows)}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][4] == want[k][4] and got[k][-1] == want[k][-1]


def test_current_subscribers(feed, feed_rows):
    want = {}
    for cust, rows in by_customer(first_deliveries(feed_rows)).items():
        last = rows[-1]
        if last[2] != "delete":
            want[cust] = (last[0], last[-1])
    got = {r["customerID"]: (r["last_change_id"], r["Churn"]) for r in ch.current_subscribers(feed).collect()}
    assert got == want


@pytest.mark.parametrize("bucket", ["minute", "hour", "day"])
def test_history_intervals(feed, feed_rows, bucket):
    want = {}
    for rows in by_customer(first_deliveries(feed_rows)).values():
        for i, r in enumerate(rows):
            if r[2] != "delete":
                nxt = rows[i + 1][3] if i + 1 < len(rows) else None
                want[r[0]] = nxt
    got = {r["change_id"]: r["valid_to"] for r in ch.subscriber_history(feed, bucket).collect()}
    assert got == want


@pytest.mark.parametrize("bucket", ["minute", "hour", "day"])
def test_churn_transitions(feed, feed_rows, bucket):
    want = set()
    for rows in by_customer(first_deliveries(feed_rows)).values():
        live = [r for r in rows if r[2] != "delete"]
        for p, c in zip(live, live[1:]):
            churned = lambda r: r[-1] is not None and r[-1].strip(" ").lower() == "yes"
            if churned(c) and not churned(p):
                want.add(c[0])
    got = {r["change_id"] for r in ch.churn_transitions(feed, bucket).collect()}
    assert got == want


def test_neighbour_matches_window_over_whole_key(spark):
    rnd = random.Random(11)
    rows = [("k" if rnd.random() < 0.7 else f"k{rnd.randrange(5)}", i, rnd.randrange(0, 10_000), rnd.random() < 0.5) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, id long, t long, ok boolean")
    got = neighbour(df, "key", ["t", "id"], F.floor(F.col("t") / 97), F.col("id"), "prev", candidate=F.col("ok"))
    got_next = neighbour(df, "key", ["t", "id"], F.floor(F.col("t") / 97), F.col("id"), "nxt", candidate=F.col("ok"), direction="next")
    want_prev, want_next = {}, {}
    for key in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == key], key=lambda r: (r[2], r[1]))
        last = None
        for r in seq:
            want_prev[r[1]] = last
            if r[3]:
                last = r[1]
        nxt = None
        for r in reversed(seq):
            want_next[r[1]] = nxt
            if r[3]:
                nxt = r[1]
    assert {r["id"]: r["prev"] for r in got.collect()} == want_prev
    assert {r["id"]: r["nxt"] for r in got_next.collect()} == want_next


def test_validation_reasons(spark):
    # Made-up deliveries breaking each rule once.
    t = T0
    base = [None] * len(RAW_ATTRIBUTES)

    def row(cid, op, changed, received, tenure=5, total="1.00"):
        attrs = list(base)
        attrs[RAW_ATTRIBUTES.index("tenure")] = tenure
        attrs[RAW_ATTRIBUTES.index("TotalCharges")] = total
        return tuple([cid, "A", op, changed, received, "crm"] + attrs)

    rows = [
        row(1, "upsert", t, t),
        row(2, "update", t, t - timedelta(seconds=1)),
        row(3, "update", t, t, tenure=None),
        row(4, "update", t, t, tenure=121),
        row(5, "update", t, t, total="1,000"),
        row(6, "delete", t, t, tenure=None, total="x"),
        row(7, "update", t, t),
        row(7, "update", t, t),
    ]
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    got = sorted((r["change_id"], r["reason"]) for r in ch.validate_changes(df).collect())
    assert got == [
        (1, "unknown_op"),
        (2, "received_before_changed"),
        (3, "tenure_out_of_range"),
        (4, "tenure_out_of_range"),
        (5, "malformed_total_charges"),
    ]
    assert sorted(r["change_id"] for r in ch.valid_changes(df).collect()) == [6, 7, 7]


def test_history_refresh_equals_full_rebuild(spark, feed_rows):
    rows = sorted(feed_rows, key=lambda r: r[4])
    early, late = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    first = spark.createDataFrame(early, CHANGE_SCHEMA)
    everything = spark.createDataFrame(rows, CHANGE_SCHEMA)
    new = spark.createDataFrame(late, CHANGE_SCHEMA)
    refreshed = ch.refresh_history(ch.subscriber_history(first), everything, new)
    full = ch.subscriber_history(everything)
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0


def test_a_third_of_the_feed_on_one_customer(spark):
    """One customer with a third of all rows: window groups stay small and results exact."""
    rnd = random.Random(21)
    rows = []
    for i in range(3000):
        cust = "HOT-LINE" if i % 3 == 0 else f"C-{rnd.randrange(400):04d}"
        changed = T0 + timedelta(minutes=rnd.randrange(0, 60 * 24 * 120))
        attrs = {a: None for a in RAW_ATTRIBUTES}
        attrs.update(Churn=rnd.choice(["Yes", "No"]), Contract=rnd.choice(["One year", "Two year"]))
        rows.append(tuple([i, cust, "update", changed, changed + timedelta(seconds=5), "crm"] + [attrs[a] for a in RAW_ATTRIBUTES]))
    feed = spark.createDataFrame(rows, CHANGE_SCHEMA)
    groups = feed.groupBy("customerID", time_bucket("changed_at").alias("b")).count().agg(F.max("count")).first()[0]
    assert groups <= 10  # the hot customer's 1,000 rows spread over its hours
    want = set()
    for seq in by_customer(first_deliveries(rows)).values():
        for p, c in zip(seq, seq[1:]):
            if c[-1] == "Yes" and p[-1] == "No":
                want.add(c[0])
    assert {r["change_id"] for r in ch.churn_transitions(feed).collect()} == want
