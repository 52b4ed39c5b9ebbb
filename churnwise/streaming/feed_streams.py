"""Streaming jobs: current subscribers, live contract churn, churn alerts and daily counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from churnwise.functions.numeric import pct
from churnwise.functions.text import is_malformed_number, norm, yes_flag
from churnwise.functions.time import utc_day
from churnwise.operators.changes import ORDER, STATE_COLUMNS, TRANSITION_COLUMNS, deduplicate_changes, is_busy, transitions_from, with_previous_state
from churnwise.schema import CHANGE_SCHEMA, RAW_ATTRIBUTES
from churnwise.streaming.sink import AppendLog, VersionedTable

STATE_SCHEMA = T.StructType(
    [T.StructField("customerID", T.StringType())]
    + [T.StructField(n, CHANGE_SCHEMA[n].dataType) for n in ("op", "change_id", "changed_at", "received_at")]
    + [CHANGE_SCHEMA[a] for a in RAW_ATTRIBUTES]
)
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("segment_value", T.StringType()),
        T.StructField("total_customers", T.LongType()),
        T.StructField("churned", T.LongType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("changes", T.LongType()),
        T.StructField("customers", T.LongType()),
        T.StructField("deletes", T.LongType()),
        T.StructField("max_changed_at", T.TimestampType()),
    ]
)
FINISHED_SCHEMA = T.StructType([f for f in DAILY_SCHEMA.fields if f.name != "max_changed_at"])
HISTORY_SCHEMA = T.StructType([CHANGE_SCHEMA[n] for n in ("change_id", "received_at", *STATE_COLUMNS)])
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("customerID", T.StringType()),
        T.StructField("churned_at", T.TimestampType()),
        T.StructField("tenure", T.IntegerType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("monthly_charges", T.DecimalType(10, 2)),
    ]
)


def change_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The change feed as a file stream with its declared schema, files taken in arrival order."""
    reader = spark.readStream.schema(CHANGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its output tables."""

    checkpoint: str
    output: str


def _run(query_builder, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ------------------------------------------------------------- current state


def latest_state(rows: DataFrame) -> DataFrame:
    """Per customer the newest change by (changed_at, change_id), tombstones (deletes) kept.

    Among deliveries of that change the earliest received wins (its received
    time is ordered negated), so a redelivery with other values never
    replaces the first delivery, whichever batch each arrives in.
    """
    first_delivery = -F.unix_micros("received_at")
    last = F.max(F.struct(*ORDER, first_delivery.alias("_r"), "received_at", "op", *RAW_ATTRIBUTES)).alias("s")
    return rows.groupBy("customerID").agg(last).select(
        "customerID",
        F.col("s.op").alias("op"),
        F.col("s.change_id").alias("change_id"),
        F.col("s.changed_at").alias("changed_at"),
        F.col("s.received_at").alias("received_at"),
        *[F.col(f"s.{a}").alias(a) for a in RAW_ATTRIBUTES],
    )


def staged_contribution(state: DataFrame) -> DataFrame:
    """Contract type and churn flag of the state rows that count in the live churn report.

    A customer counts when it exists (last change not a delete) and staging can
    type its record (total charges not malformed).
    """
    counted = (F.col("op") != "delete") & ~is_malformed_number("TotalCharges")
    return state.filter(counted).select(
        "customerID", norm("Contract").alias("segment_value"), yes_flag("Churn").alias("is_churned")
    )


class CurrentStateSink:
    """Upserts each micro-batch into the current-state table, and optionally live contract counts.

    The new state version is the old one merged with the batch's newest change
    per customer, so repeats and older late changes have no effect and a delete
    leaves a tombstone that still orders later arrivals.  With ``counts`` the
    contract churn totals are updated by the changed customers only: their old
    contribution is retracted and the new one added.
    """

    def __init__(self, spark: SparkSession, root: str, counts: bool = False) -> None:
        self.spark = spark
        self.state = VersionedTable(spark, f"{root}/state", STATE_SCHEMA)
        self.counts = VersionedTable(spark, f"{root}/counts", COUNTS_SCHEMA) if counts else None
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.is_committed(batch_id):
            return
        old = self.state.read_before(batch_id)
        incoming = latest_state(batch)
        new = latest_state(old.unionByName(incoming))
        if self.counts is not None and not self.counts.is_committed(batch_id):
            self._count(batch_id, old, new, incoming.select("customerID"))
        self.state.commit(batch_id, self.state.write(batch_id, new))

    def _count(self, batch_id: int, old: DataFrame, new: DataFrame, changed: DataFrame) -> None:
        before = staged_contribution(old.join(changed, "customerID", "left_semi")).withColumn("w", F.lit(-1))
        after = staged_contribution(new.join(changed, "customerID", "left_semi")).withColumn("w", F.lit(1))
        delta = before.unionByName(after).groupBy("segment_value").agg(
            F.sum("w").cast("bigint").alias("total_customers"),
            F.sum(F.when(F.col("is_churned"), F.col("w")).otherwise(0)).cast("bigint").alias("churned"),
        )
        prev = self.counts.read_before(batch_id)
        totals = prev.unionByName(delta).groupBy("segment_value").agg(
            F.sum("total_customers").cast("bigint").alias("total_customers"),
            F.sum("churned").cast("bigint").alias("churned"),
        )
        self.counts.commit(batch_id, self.counts.write(batch_id, totals))

    def current_subscribers(self) -> DataFrame:
        return self.state.read().filter(F.col("op") != "delete").select(
            "customerID",
            *RAW_ATTRIBUTES,
            F.col("change_id").alias("last_change_id"),
            F.col("changed_at").alias("last_changed_at"),
        )

    def segment_churn(self) -> DataFrame:
        churned = F.when(F.col("churned") > 0, F.col("churned"))
        return self.counts.read().filter(F.col("total_customers") > 0).select(
            "segment_value", "total_customers", churned.alias("churned_customers"),
            pct(churned, "total_customers").alias("churn_rate_pct"),
        )


def stream_current_subscribers(
    changes: DataFrame, paths: StreamPaths, available_now: bool = True, counts: bool = False
) -> tuple[StreamingQuery, CurrentStateSink]:
    """Start the upsert stream; the sink's tables hold the maintained result."""
    sink = CurrentStateSink(changes.sparkSession, paths.output, counts=counts)
    query = _run(changes.writeStream.foreachBatch(sink), paths, available_now)
    return query, sink


# ------------------------------------------------------------- churn alerts


class ChurnEventSink:
    """Keeps the change history and the churn events, revising events of touched customers.

    New changes, and earlier deliveries of known ones, are appended to the
    history, which is read back deduplicated by first delivery.  It holds only the
    columns that churn events are made from.
    For each customer the batch touches, only the stretch of history from its
    last non-delete change before the batch's earliest new change onwards is
    re-examined: a late change can add or retract events only there, and the
    events before that point stay as they are.  So a busy customer costs the
    tail of its history per batch, not all of it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.history = AppendLog(spark, f"{root}/history", HISTORY_SCHEMA)
        self.events = VersionedTable(spark, f"{root}/events", EVENT_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.events.is_committed(batch_id):
            return
        if not self.history.is_committed(batch_id):
            # Keep a delivery if its change is new, or if it was received before the one
            # stored (stored order is only roughly arrival order); the earliest wins on read.
            known = self.history.read().groupBy("change_id").agg(F.min("received_at").alias("_known"))
            cands = deduplicate_changes(batch, HISTORY_SCHEMA.names).join(known, "change_id", "left")
            fresh = cands.filter(F.col("_known").isNull() | (F.col("received_at") < F.col("_known"))).drop("_known")
            self.history.append(batch_id, fresh)
        stored = self.history.read()
        history = deduplicate_changes(stored, HISTORY_SCHEMA.names)
        new = self.history.table.read(batch_id)
        order = F.struct("changed_at", "change_id")
        start = new.groupBy("customerID").agg(F.min(order).alias("t0"))
        earlier = (
            history.filter(F.col("op") != "delete")
            .join(start, "customerID", "inner")
            .filter(order < F.col("t0"))
            .groupBy("customerID")
            .agg(F.max(order).alias("p"))
        )
        bounds = start.join(earlier, "customerID", "left").select("customerID", "p")
        region = history.join(bounds, "customerID", "inner").filter(F.col("p").isNull() | (order >= F.col("p")))
        revised = transitions_from(with_previous_state(region.drop("p"), busy=is_busy(stored), unique=True))
        old = self.events.read_before(batch_id).join(bounds, "customerID", "left")
        kept = old.join(start.select("customerID"), "customerID", "left_anti").unionByName(
            old.join(start.select("customerID"), "customerID", "left_semi").filter(
                F.col("p").isNotNull() & (F.struct(F.col("churned_at").alias("changed_at"), "change_id") <= F.col("p"))
            )
        )
        events = kept.select(*TRANSITION_COLUMNS).unionByName(revised.select(*TRANSITION_COLUMNS))
        self.events.commit(batch_id, self.events.write(batch_id, events))

    def churn_events(self) -> DataFrame:
        return self.events.read()


def stream_churn_transitions(changes: DataFrame, paths: StreamPaths, available_now: bool = True) -> tuple[StreamingQuery, ChurnEventSink]:
    """Start the churn-alert stream; its sink holds the events."""
    sink = ChurnEventSink(changes.sparkSession, paths.output)
    return _run(changes.writeStream.foreachBatch(sink), paths, available_now), sink


# ------------------------------------------------------------- daily counts


class DailyCountSink:
    """Adds each batch's per-day counts of newly seen changes and (customer, day) pairs.

    Each committed batch adds one small folder of per-day partial counts (and
    the latest changed_at it saw); the daily table is their sum.  A day is
    finished once the latest changed_at seen is more than the allowed lateness
    past the day's end: the watermark has passed it and no later delivery can
    change its counts.
    """

    def __init__(self, spark: SparkSession, root: str, lateness_days: int = 35) -> None:
        self.partials = AppendLog(spark, f"{root}/partials", DAILY_SCHEMA)
        self.finished = VersionedTable(spark, f"{root}/finished", FINISHED_SCHEMA)
        self.lateness_days = lateness_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.finished.is_committed(batch_id):
            return
        counts = batch.groupBy("day").agg(
            F.sum("is_change").cast("bigint").alias("changes"),
            F.sum("is_customer").cast("bigint").alias("customers"),
            F.sum("is_delete").cast("bigint").alias("deletes"),
            F.max("changed_at").alias("max_changed_at"),
        )
        if not self.partials.is_committed(batch_id):
            self.partials.append(batch_id, counts)
        self.finished.commit(batch_id, self.finished.write(batch_id, self.finished_daily_counts()))

    def daily_counts(self) -> DataFrame:
        """Counts of every day seen so far (the last days may still grow)."""
        return self.partials.read().groupBy("day").agg(
            F.sum("changes").cast("bigint").alias("changes"),
            F.sum("customers").cast("bigint").alias("customers"),
            F.sum("deletes").cast("bigint").alias("deletes"),
        )

    def finished_daily_counts(self) -> DataFrame:
        """Counts of the days the watermark has passed; these rows are final.

        The latest changed_at seen is one value, read to the driver and used as
        a literal bound.
        """
        latest = self.partials.read().agg(F.max("max_changed_at").alias("m")).first()["m"]
        daily = self.daily_counts()
        if latest is None:
            return daily.limit(0)
        open_from = F.date_sub(utc_day(F.lit(latest).cast("timestamp")), self.lateness_days)
        return daily.filter(F.col("day") < open_from)

    def published_finished_counts(self) -> DataFrame:
        """The finished-days table as committed by the latest batch."""
        return self.finished.read()


def daily_change_rows(changes: DataFrame, lateness: str = "35 days") -> DataFrame:
    """First sightings per change and per (customer, day), within the allowed lateness.

    Both deduplications keep state only while the watermark (latest changed_at
    seen minus ``lateness``) has not passed, and drop rows later than it.
    """
    w = changes.withWatermark("changed_at", lateness).withColumn("day", utc_day("changed_at"))
    per_change = w.dropDuplicatesWithinWatermark(["change_id"]).select(
        "day",
        "changed_at",
        F.lit(1).alias("is_change"),
        F.lit(0).alias("is_customer"),
        F.when(F.col("op") == "delete", 1).otherwise(0).alias("is_delete"),
    )
    per_customer = w.dropDuplicatesWithinWatermark(["customerID", "day"]).select(
        "day", "changed_at", F.lit(0).alias("is_change"), F.lit(1).alias("is_customer"), F.lit(0).alias("is_delete")
    )
    return per_change.unionByName(per_customer)


def stream_daily_change_counts(
    changes: DataFrame, paths: StreamPaths, available_now: bool = True, lateness_days: int = 35
) -> tuple[StreamingQuery, DailyCountSink]:
    """Start the daily-count stream; its sink holds the counts."""
    sink = DailyCountSink(changes.sparkSession, paths.output, lateness_days)
    rows = daily_change_rows(changes, f"{lateness_days} days")
    return _run(rows.writeStream.foreachBatch(sink), paths, available_now), sink
