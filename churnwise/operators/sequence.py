"""Neighbour lookups along each key's ordered rows, safe for very hot keys.

A window partitioned by the key alone sends all rows of one key to one task;
in the change feed one subscriber line holds a tenth of all rows.  Here the
window is partitioned by (key, time bucket) instead, so a hot key spreads
over as many tasks as it has buckets.  The neighbour of a bucket's first (or
last) row lives in an earlier (or later) bucket: each bucket is summarised by
its last (or first) candidate with a partial aggregate, a second window over
these summaries (at most one row per key and bucket) carries that value across
buckets, and a join on (key, bucket) hands it back to the rows that need it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = "hour"


def time_bucket(ts: Column | str, unit: str = DEFAULT_BUCKET) -> Column:
    """Start of the UTC-independent bucket holding a timestamp (epoch-based)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    width = {"minute": 60, "hour": 3600, "day": 86400}[unit] * 1_000_000
    return F.floor(F.unix_micros(c) / F.lit(width)).cast("long")


def neighbour(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    value: Column,
    name: str,
    candidate: Column | None = None,
    direction: str = "previous",
) -> DataFrame:
    """Add column ``name``: ``value`` of the nearest earlier (or later) row of the same key.

    Only rows where ``candidate`` holds are eligible neighbours (all rows when
    it is None).  ``order`` must be unique within a key and ``bucket`` must be
    non-decreasing along it.  The result is NULL where no eligible row exists.
    """
    if direction == "both":
        raise ValueError("use neighbours() for both directions")
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    cand = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], value.alias("v"))
    if candidate is not None:
        cand = F.when(candidate, cand)
    base = df.withColumn("_bkt", bucket).withColumn("_cand", cand)

    in_bucket = Window.partitionBy(key, "_bkt").orderBy(*order)
    if direction == "previous":
        near = F.last("_cand", ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
        edge = F.max("_cand")
        across = Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
        carry = F.last("_edge", ignorenulls=True).over(across)
    else:
        near = F.first("_cand", ignorenulls=True).over(in_bucket.rowsBetween(1, Window.unboundedFollowing))
        edge = F.min("_cand")
        across = Window.partitionBy(key).orderBy("_bkt").rowsBetween(1, Window.unboundedFollowing)
        carry = F.first("_edge", ignorenulls=True).over(across)

    rows = base.withColumn("_near", near)
    summaries = base.groupBy(key, "_bkt").agg(edge.alias("_edge")).select(key, "_bkt", carry.alias("_carry"))
    joined = rows.join(summaries, [key, "_bkt"], "left")
    out = joined.withColumn(name, F.coalesce(F.col("_near"), F.col("_carry")).getField("v"))
    return out.drop("_bkt", "_cand", "_near", "_carry")


def neighbours(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    value: Column,
    previous_name: str,
    next_name: str,
    candidate: Column | None = None,
) -> DataFrame:
    """Both neighbours at once: the windows, bucket summaries and join are shared."""
    cand = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], value.alias("v"))
    if candidate is not None:
        cand = F.when(candidate, cand)
    base = df.withColumn("_bkt", bucket).withColumn("_cand", cand)
    in_bucket = Window.partitionBy(key, "_bkt").orderBy(*order)
    before = F.last("_cand", ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("_cand", ignorenulls=True).over(in_bucket.rowsBetween(1, Window.unboundedFollowing))
    across = Window.partitionBy(key).orderBy("_bkt")
    rows = base.withColumn("_near_p", before).withColumn("_near_n", after)
    summaries = base.groupBy(key, "_bkt").agg(F.max("_cand").alias("_last"), F.min("_cand").alias("_first")).select(
        key,
        "_bkt",
        F.last("_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_p"),
        F.first("_first", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_n"),
    )
    joined = rows.join(summaries, [key, "_bkt"], "left")
    out = joined.withColumn(previous_name, F.coalesce("_near_p", "_carry_p").getField("v")).withColumn(
        next_name, F.coalesce("_near_n", "_carry_n").getField("v")
    )
    return out.drop("_bkt", "_cand", "_near_p", "_near_n", "_carry_p", "_carry_n")
