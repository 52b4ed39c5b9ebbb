"""Streaming jobs run to completion over the change-feed files of a folder.

Each call takes a fresh checkpoint and output folder below the shared work
folder, runs the stream with an available-now trigger (all files present,
then stop) and returns the maintained result.  Long-running deployments call
the functions of :mod:`churnwise.streaming.feed_streams` with their own paths
and a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.schema import CHANGE_SCHEMA
from churnwise.session import fresh_path
from churnwise.sources.files import table_path
from churnwise.streaming.feed_streams import (
    StreamPaths,
    change_stream,
    stream_churn_transitions,
    stream_current_subscribers,
    stream_daily_change_counts,
)

FEED_FILE = "subscriber_changes.parquet"


def feed_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change-feed table of a folder as a stream, whether it is one file or a folder of parts.

    A file stream needs a folder: a single-file table is streamed from its
    parent folder with a file-name filter, a folder of parts directly.
    """
    path = table_path(source_dir, "subscriber_changes")
    files = spark.read.schema(CHANGE_SCHEMA).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + FEED_FILE):
        return change_stream(spark, source_dir, FEED_FILE)
    return change_stream(spark, path)


def _paths(spark: SparkSession, name: str) -> StreamPaths:
    root = fresh_path(spark, "streams", name)
    return StreamPaths(checkpoint=f"{root}/checkpoint", output=f"{root}/output")


def stream_current_subscribers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into the current-subscriber table; return the maintained table."""
    query, sink = stream_current_subscribers(feed_stream(spark, source_dir), _paths(spark, "current"))
    query.awaitTermination()
    return sink.current_subscribers()


def stream_segment_churn_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into live churn counts by contract type; return them."""
    query, sink = stream_current_subscribers(
        feed_stream(spark, source_dir), _paths(spark, "segment_churn"), counts=True
    )
    query.awaitTermination()
    return sink.segment_churn()


def stream_churn_transitions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into churn alerts revised by late changes; return the events."""
    query, sink = stream_churn_transitions(feed_stream(spark, source_dir), _paths(spark, "churn_events"))
    query.awaitTermination()
    return sink.churn_events()


def stream_daily_change_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into daily counts with a 35-day watermark; return all days."""
    query, sink = stream_daily_change_counts(feed_stream(spark, source_dir), _paths(spark, "daily_counts"))
    query.awaitTermination()
    return sink.daily_counts()
