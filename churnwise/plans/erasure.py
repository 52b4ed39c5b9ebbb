"""Erasure requests: rows of customers erased at the source leave every relation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.changes import ORDER, subscriber_history
from churnwise.operators.events import churn_events
from churnwise.plans.feed import change_feed
from churnwise.plans.marts import raw_subscribers, stored_dimension
from churnwise.plans.publish import Publisher

MARKS_A_CUSTOMER = 16  # places in the marks for each erased customer; about one in 16 others is taken for erased at first
MOST_MARKS = 2**25


def erased_customers(changes: DataFrame) -> DataFrame:
    """Customers whose last change is a delete (``erased_id``), with that change (``erasure_id``)."""
    last = changes.groupBy("customerID").agg(F.max(F.struct(*ORDER, "op")).alias("s"))
    return last.where("s.op = 'delete'").select(F.col("customerID").alias("erased_id"), F.col("s.change_id").alias("erasure_id"))


def possibly_erased(rows: DataFrame, erased: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of customers that may be erased, and all others.

    Each erased customer marks one of many places, 64 to a number.  These few numbers
    reach every task; a customer whose place has no mark is certainly not erased.
    """
    places = min(max(erased.count(), 1) * MARKS_A_CUSTOMER, MOST_MARKS)

    def place(customer: str) -> Column:
        return F.pmod(F.xxhash64(customer), F.lit(places))

    marked = erased.select(place("erased_id").alias("_place")).selectExpr("_place div 64 AS _group", "shiftleft(1L, int(_place % 64)) AS _mark")
    marks = marked.groupBy("_group").agg(F.bit_or("_mark").alias("_marks"))
    found = rows.withColumn("_place", place(key)).join(F.broadcast(marks), F.expr("_place div 64 = _group"), "left")
    maybe = F.col(key).isNotNull() & F.coalesce(F.expr("getbit(_marks, int(_place % 64)) = 1"), F.lit(False))
    return found.where(maybe).select(*rows.columns), found.where(~maybe).select(*rows.columns)


def without_erased(rows: DataFrame, erased: DataFrame, key: str) -> DataFrame:
    """Rows of all other customers, unchanged; rows without a key stay."""
    maybe, others = possibly_erased(rows, erased, key)
    return others.unionByName(maybe.join(erased, F.col(key) == F.col("erased_id"), "left_anti"))


def purged_changes(changes: DataFrame, erased: DataFrame) -> DataFrame:
    """The feed without erased customers, but for the deletes that prove their erasure.

    Those deletes also keep changes that arrive late from undoing it.
    """
    maybe, others = possibly_erased(changes, erased, "customerID")
    same = (F.col("customerID") == F.col("erased_id")) & (F.col("change_id") != F.col("erasure_id"))
    return others.unionByName(maybe.join(erased, same, "left_anti"))


def purge_erased_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write purged versions of five relations to the ``purged`` layer; count the rows that went from each."""
    changes, dim, pub = change_feed(spark, source_dir), stored_dimension(spark, source_dir), Publisher(spark)
    erased = pub.publish_extra_table("purged", "erased_customers", erased_customers(changes))
    relations = {
        "subscribers": (raw_subscribers(spark, source_dir), "customerID"),
        "subscriber_history": (pub.publish_extra_table("marts", "subscriber_history", subscriber_history(changes)), "customerID"),
        "dim_customers": (dim, "customer_id"),
        "fct_churn_events": (pub.publish("fct_churn_events", churn_events(dim)), "customer_id"),
    }
    purged = {name: (rows, without_erased(rows, erased, key)) for name, (rows, key) in relations.items()}
    purged["subscriber_changes"] = (changes, purged_changes(changes, erased))
    counts = []
    for name, (rows, kept) in purged.items():
        before, after = rows.count(), pub.publish_extra_table("purged", name, kept).count()
        counts.append((name, before, before - after))
    return spark.createDataFrame(counts, "relation string, rows_before bigint, rows_removed bigint")
