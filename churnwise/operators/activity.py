"""Distinct subscribers with changes over ranges of days, from one mergeable sketch per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.time import utc_day

SKETCH_BITS = 13  # 2^13 hashes: a standard error of 1.1%
RANGE_DAYS = (7, 30, 90)


def daily_sketches(changes: DataFrame) -> DataFrame:
    """One theta sketch of the changed customers for each UTC day with changes: day, sketch."""
    return changes.groupBy(utc_day("changed_at").alias("day")).agg(F.theta_sketch_agg("customerID", F.lit(SKETCH_BITS)).alias("sketch"))


def merged_sketches(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored sketches with those of new deliveries merged in; days without new ones keep theirs as it is."""
    days = new.withColumnRenamed("sketch", "more")
    both = F.theta_union("sketch", "more", F.lit(SKETCH_BITS))
    return stored.join(days, "day", "full").select("day", F.coalesce(both, "sketch", "more").alias("sketch"))


def rolling_active_subscribers(sketches: DataFrame, ranges: Sequence[int] = RANGE_DAYS) -> DataFrame:
    """Estimated distinct customers for every day and range length, from the daily sketches alone.

    A union keeps the smallest hashes of its sketches, so estimates don't depend on
    the order or number of merges.  A range ends on its day and is ``days`` long.  Each sketch goes to the ranges
    that hold its day, so the work depends on the days covered, not on the changes.
    """
    span = sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    lengths = F.explode(F.array(*[F.lit(int(n)) for n in ranges]))
    if span["first"] is None:
        return sketches.sparkSession.createDataFrame([], "day date, days int, customers_estimate bigint")
    dealt = sketches.select("sketch", "day", lengths.alias("days"))
    until = F.least(F.date_add("day", F.col("days") - 1), F.lit(span["last"]))
    dealt = dealt.select("sketch", "days", F.explode(F.sequence("day", until)).alias("day"))
    known = dealt.groupBy("day", "days").agg(F.theta_sketch_estimate(F.theta_union_agg("sketch", F.lit(SKETCH_BITS))).alias("customers_estimate"))
    every = sketches.sparkSession.range(1).select(F.explode(F.sequence(F.lit(span["first"]), F.lit(span["last"]))).alias("day"))
    every = every.select("day", lengths.alias("days"))
    return every.join(known, ["day", "days"], "left").select("day", "days", F.coalesce("customers_estimate", F.lit(0)).alias("customers_estimate"))
