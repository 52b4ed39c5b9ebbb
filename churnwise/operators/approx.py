"""Approximate aggregates for cheap monitoring over the whole feed.

Distinct counts use HyperLogLog++ sketches and quantiles the Greenwald-Khanna
summaries built into Spark; both merge partial sketches, so no group's rows
meet in one task.  Heavy hitters use Spark's one-pass frequent-items summary
to find a bounded candidate set, then count only the candidates exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.time import MICROS_PER_SECOND, utc_day, utc_month

# Relative standard deviation of the distinct-count sketches (1%: errors beyond 5% are 5 sigma).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error about n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_active_subscribers_by_month(changes: DataFrame) -> DataFrame:
    """Approximate distinct customers per UTC month of changed_at."""
    return changes.groupBy(utc_month("changed_at").alias("month")).agg(
        F.approx_count_distinct("customerID", DISTINCT_RSD).alias("customers_estimate")
    )


def approx_distinct_customers_by_source(changes: DataFrame) -> DataFrame:
    """Approximate distinct customers per source system."""
    return changes.groupBy("source_system").agg(
        F.approx_count_distinct("customerID", DISTINCT_RSD).alias("customers_estimate")
    )


def approx_charge_quantiles_by_contract(dim: DataFrame) -> DataFrame:
    """Quartiles and 90th percentile of monthly charges per contract type (NULL a group)."""
    q = F.percentile_approx("monthly_charges", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    agg = dim.groupBy("contract_type").agg(F.count("monthly_charges").alias("n"), q.alias("q"))
    return agg.select(
        "contract_type",
        "n",
        *[F.col("q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


def delivery_delay_seconds() -> F.Column:
    """Delivery delay of a row in whole seconds, rounded down."""
    delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
    return F.floor(delay / F.lit(MICROS_PER_SECOND)).cast("bigint")


def approx_delivery_delay_percentiles(changes: DataFrame) -> DataFrame:
    """Median and 99th percentile of delivery delay per UTC day of changed_at (every row counts)."""
    q = F.percentile_approx(delivery_delay_seconds(), [0.5, 0.99], QUANTILE_ACCURACY)
    agg = changes.groupBy(utc_day("changed_at").alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "day", "n", F.col("q")[0].alias("p50_delay_seconds"), F.col("q")[1].alias("p99_delay_seconds")
    )


def approx_heavy_change_customers(changes: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all feed rows, with their row counts.

    ``freqItems`` returns every value more frequent than its support (plus
    possibly some false positives) in one pass, with memory bounded by
    1/support per task; at support share/2 the candidate list has at most
    2/share values, a proven bound, so it is shipped to the scan as an IN list.
    The candidates' rows are then counted exactly and filtered at ``share``.
    """
    support = share / 2
    cands = changes.select("customerID").freqItems(["customerID"], support).first()[0]
    cands = [c for c in cands if c is not None]
    if not cands:
        return changes.sparkSession.createDataFrame([], "customerID string, changes_estimate bigint")
    n_rows = changes.agg(F.count(F.lit(1))).first()[0]
    counts = changes.filter(F.col("customerID").isin(*cands)).groupBy("customerID").agg(
        F.count(F.lit(1)).alias("changes_estimate")
    )
    return counts.filter(F.col("changes_estimate") >= F.lit(share * n_rows))
