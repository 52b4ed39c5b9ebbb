"""Streaming jobs: many micro-batches, a stop and restart, and replayed batches."""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnwise.functions.time import utc_day
from churnwise.operators.changes import churn_transitions, current_subscribers
from churnwise.operators.reports import segment_churn
from churnwise.plans.marts import dimension_from
from churnwise.sources.files import read_changes, table_path
from churnwise.streaming.feed_streams import (
    CurrentStateSink,
    StreamPaths,
    change_stream,
    stream_churn_transitions,
    stream_current_subscribers,
    stream_daily_change_counts,
)
from tests.conftest import data_dir


def split_feed(src: str, dest: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in stored order, oldest modification time first."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        paths.append(path)
    return paths


def same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def feed_path_of(tables: str) -> str:
    return table_path(data_dir(tables), "subscriber_changes")


@pytest.fixture(scope="module")
def feed_path():
    return table_path(data_dir("sf0.001"), "subscriber_changes")


def test_upsert_over_many_batches_with_restart(spark, scratch, feed_path):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    parts = split_feed(feed_path, scratch, 6)
    paths = StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    for p in parts[:3]:
        os.rename(p, os.path.join(feed_dir, os.path.basename(p)))
    q, _ = stream_current_subscribers(change_stream(spark, feed_dir, max_files_per_trigger=1), paths, counts=True)
    q.awaitTermination()
    for p in parts[3:]:
        os.rename(p, os.path.join(feed_dir, os.path.basename(p)))
    q, sink = stream_current_subscribers(change_stream(spark, feed_dir, max_files_per_trigger=1), paths, counts=True)
    q.awaitTermination()
    assert sink.state.latest_version() >= 5
    feed = read_changes(spark, feed_path)
    same_rows(sink.current_subscribers(), current_subscribers(feed))
    raw = current_subscribers(feed).drop("last_change_id", "last_changed_at")
    same_rows(sink.segment_churn(), segment_churn(dimension_from(raw)))


def test_replayed_batch_changes_nothing(spark, scratch, feed_path):
    feed = read_changes(spark, feed_path)
    sink = CurrentStateSink(spark, os.path.join(scratch, "sink"), counts=True)
    first, second = feed.randomSplit([0.5, 0.5], seed=1)
    sink(first, 0)
    sink(second, 1)
    before = sink.current_subscribers()
    before_rows = before.collect()
    sink(second, 1)
    sink(first, 0)
    assert sorted(map(tuple, sink.current_subscribers().collect()), key=str) == sorted(map(tuple, before_rows), key=str)
    same_rows(sink.current_subscribers(), current_subscribers(feed))


def test_churn_events_revised_by_late_changes(spark, scratch, feed_path):
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    split_feed(feed_path, feed_dir, 5)
    paths = StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    q, sink = stream_churn_transitions(change_stream(spark, feed_dir, max_files_per_trigger=1), paths)
    q.awaitTermination()
    same_rows(sink.churn_events(), churn_transitions(read_changes(spark, feed_path)))


def test_daily_counts_exact_within_lateness(spark, scratch, feed_path):
    # Keep only deliveries at most 35 days behind the latest changed_at seen before them,
    # so the watermark may drop nothing and the counts must be exact.
    table = pq.read_table(feed_path).to_pandas()
    running = table["changed_at"].cummax().shift(1)
    keep = running.isna() | (table["changed_at"] >= running - pd.Timedelta(days=35))
    kept = table[keep.values]
    src = os.path.join(scratch, "kept.parquet")
    pq.write_table(pa.Table.from_pandas(kept, preserve_index=False), src)
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    split_feed(src, feed_dir, 4)
    paths = StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    q, sink = stream_daily_change_counts(change_stream(spark, feed_dir, max_files_per_trigger=1), paths)
    q.awaitTermination()
    feed = read_changes(spark, src)
    exact = feed.groupBy(utc_day("changed_at").alias("day")).agg(
        F.count_distinct("change_id").alias("changes"),
        F.count_distinct("customerID").alias("customers"),
        F.count_distinct(F.when(F.col("op") == "delete", F.col("change_id"))).alias("deletes"),
    )
    same_rows(sink.daily_counts(), exact)
    finished = sink.published_finished_counts()
    assert finished.count() > 0
    same_rows(finished, exact.join(finished.select("day"), "day", "left_semi"))
    latest = feed.agg(F.max("changed_at")).first()[0]
    assert finished.agg(F.max("day")).first()[0] < latest.date()


def test_stream_job_reads_a_folder_of_parts(spark, scratch, feed_path):
    from churnwise.plans.streams import stream_current_subscribers_job

    folder = os.path.join(scratch, "tables")
    os.makedirs(os.path.join(folder, "subscriber_changes.parquet"))
    split_feed(feed_path, os.path.join(folder, "subscriber_changes.parquet"), 3)
    got = stream_current_subscribers_job(spark, folder)
    same_rows(got, current_subscribers(read_changes(spark, feed_path)))


def test_churn_events_on_shuffled_invented_feed(spark, scratch):
    from tests.test_changes import make_feed

    from churnwise.schema import CHANGE_SCHEMA

    rows = make_feed(seed=9, n_changes=900)
    feed = spark.createDataFrame(rows, CHANGE_SCHEMA)
    # Written with the Parquet schema of the given feed (UTC timestamps), in the shuffled order.
    schema = pq.read_schema(feed_path_of("sf0.001"))
    columns = list(zip(*rows))
    table = pa.table(
        [
            pa.array([v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in col], type=field.type)
            for col, field in zip(columns, schema)
        ],
        schema=schema,
    )
    single = os.path.join(scratch, "invented.parquet")
    pq.write_table(table, single)
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    split_feed(single, feed_dir, 12)
    paths = StreamPaths(os.path.join(scratch, "ck"), os.path.join(scratch, "out"))
    q, sink = stream_churn_transitions(change_stream(spark, feed_dir, max_files_per_trigger=1), paths)
    q.awaitTermination()
    same_rows(sink.churn_events(), churn_transitions(feed))
    q, sink = stream_current_subscribers(
        change_stream(spark, feed_dir, max_files_per_trigger=2), StreamPaths(os.path.join(scratch, "ck2"), os.path.join(scratch, "out2"))
    )
    q.awaitTermination()
    same_rows(sink.current_subscribers(), current_subscribers(feed))
