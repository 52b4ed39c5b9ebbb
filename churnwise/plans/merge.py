"""Upserting the change feed into the published customer dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.changes import current_subscribers
from churnwise.operators.cleaning import stage_subscribers
from churnwise.operators.dimension import DIMENSION_COLUMNS, customer_dimension
from churnwise.operators.features import enrich_subscribers
from churnwise.plans.publish import publish_table, table_source
from churnwise.schema import RAW_ATTRIBUTES

CONTENT = [c for c in DIMENSION_COLUMNS if c != "updated_at"]


def merged_dimension(dim: DataFrame, changes: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The dimension after applying the feed.

    Customers the feed never mentions keep their rows as they are (repeats
    included).  Customers it mentions get one row built from their latest
    record, or none when that record is a delete.  A rebuilt row whose content
    equals the customer's single existing row keeps that row's ``updated_at``,
    so applying the same feed again changes nothing.
    """
    touched = changes.select(F.col("customerID").alias("_id")).distinct()
    kept = dim.join(touched, dim["customer_id"] == touched["_id"], "left_anti")
    current = current_subscribers(changes).select("customerID", *RAW_ATTRIBUTES)
    rebuilt = customer_dimension(enrich_subscribers(stage_subscribers(current)), as_of)
    previous = (
        dim.join(touched, dim["customer_id"] == touched["_id"], "left_semi")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.first(F.struct(*CONTENT)).alias("_old"),
            F.first("updated_at").alias("_old_at"),
        )
    )
    joined = rebuilt.join(previous, "customer_id", "left")
    same = (F.col("_n") == 1) & F.struct(*CONTENT).eqNullSafe(F.col("_old"))
    updated = joined.select(
        *[F.when(same, F.col("_old_at")).otherwise(F.col("updated_at")).alias(c) if c == "updated_at" else F.col(c) for c in DIMENSION_COLUMNS]
    )
    return kept.select(*DIMENSION_COLUMNS).unionByName(updated)


def merge_changes_into_dimension(
    spark: SparkSession, database: str, table: str, changes: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Apply the feed to a published dimension table and return the table read back.

    Readers see the old rows until all merged rows are written.  The table still
    names the extract that it began with as its source.
    """
    name = f"`{database}`.`{table}`"
    return publish_table(merged_dimension(spark.table(name), changes, as_of), database, table, table_source(spark, name))
