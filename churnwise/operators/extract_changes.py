"""Changes of a source that delivers full extracts, found by comparing them with the last known state."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.cleaning import stamp
from churnwise.operators.snapshots import period_states
from churnwise.schema import CHANGE_SCHEMA, RAW_ATTRIBUTES


def compared_customers(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Per customer of the extract or the feed: customerID, ``op`` that leads to the extract's row, its attributes, and ``reason``.

    ``op`` is NULL without a difference.  ``reason`` tells why a customer is set
    aside: no id, rows that conflict, or erased before.  Exact repeats count once.
    Rows are shuffled before they are compared, so that no task holds a whole input file.
    """
    rows = extract.repartition("customerID").distinct().groupBy("customerID").agg(F.count(F.lit(1)).alias("rows"), F.min(F.struct(*RAW_ATTRIBUTES)).alias("new"))
    state = period_states(changes, "period", F.lit(0)).select(F.col("customerID").alias("known_id"), F.col("op").alias("last_op"), F.struct(*RAW_ATTRIBUTES).alias("old"))
    both = rows.join(state, F.col("customerID") == F.col("known_id"), "full")
    delivered, live = F.col("rows").isNotNull(), F.coalesce(F.col("last_op") != "delete", F.lit(False))
    reason = (
        F.when(delivered & F.col("customerID").isNull(), "missing_id")
        .when(F.col("rows") > 1, "conflicting_rows")
        .when(delivered & (F.col("last_op") == "delete"), "erased_before")
    )
    op = F.when(delivered & ~live, "insert").when(~delivered & live, "delete").when(live & ~F.col("new").eqNullSafe(F.col("old")), "update")
    return both.select(
        F.coalesce("customerID", "known_id").alias("customerID"), F.when(reason.isNull(), op).alias("op"), reason.alias("reason"), "new.*"
    )


def as_changes(found: DataFrame, last_id: int, as_of: datetime | None = None) -> DataFrame:
    """The differences as deliveries of the change feed, later than all changes up to ``last_id``."""
    own = {"change_id": F.monotonically_increasing_id() + last_id + 1, "changed_at": stamp(as_of), "received_at": stamp(as_of), "source_system": F.lit("extract")}
    return found.where("op IS NOT NULL").select(*[own.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in CHANGE_SCHEMA])
