"""Month-end history of the subscriber base, rebuilt from the change feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import SEGMENT_DIMENSIONS
from churnwise.functions.numeric import pct
from churnwise.functions.time import instant_literal, utc_month
from churnwise.operators.changes import ORDER, deduplicate_changes, raw_table_at
from churnwise.operators.cleaning import stage_subscribers
from churnwise.operators.dimension import customer_dimension
from churnwise.operators.features import enrich_subscribers
from churnwise.operators.reports import REVENUE_COMPONENTS, revenue_contributions, revenue_kpis
from churnwise.operators.snapshots import is_active_state, month_end_totals, month_span, month_spine, monthly_states, states_at
from churnwise.schema import RAW_ATTRIBUTES

MONEY_SUM = T.DecimalType(20, 2)


def dimension_of_states(states: DataFrame, keep: tuple[str, ...] = ("month", "next_month")) -> DataFrame:
    """The customer dimension built from existing state rows (quarantine applied), carrying ``keep``."""
    raw = states.filter(F.col("op") != "delete").select("customerID", *RAW_ATTRIBUTES, *keep)
    staged = stage_subscribers(raw, keep=keep)
    return customer_dimension(enrich_subscribers(staged, keep=keep), keep=keep)


def dimension_as_of(changes: DataFrame, instant: datetime) -> DataFrame:
    """The customer dimension as it would have been built at an instant."""
    return customer_dimension(enrich_subscribers(stage_subscribers(raw_table_at(changes, instant))))


def _active_charge() -> Column:
    """Monthly charge of an active state (NULL as 0), 0 otherwise."""
    active = is_active_state()
    return F.when(active, F.coalesce(F.col("MonthlyCharges"), F.lit(0))).otherwise(F.lit(0)).cast(MONEY_SUM)


def monthly_mrr_series(changes: DataFrame) -> DataFrame:
    """Active subscribers and MRR at each month end of the feed's span."""
    spark = changes.sparkSession
    span = month_span(changes)
    spine = month_spine(spark, span)
    if span is None:
        return spine.select("month", F.lit(0).cast("bigint").alias("active_customers"), F.lit(0).cast(MONEY_SUM).alias("mrr"))
    states = monthly_states(changes, ("MonthlyCharges", "Churn"))
    rows = states.select(
        "month",
        "next_month",
        F.when(is_active_state(), 1).otherwise(0).cast("bigint").alias("active_customers"),
        _active_charge().alias("mrr"),
    )
    totals = month_end_totals(rows, [], ["active_customers", "mrr"], span[1])
    out = spine.join(totals, "month", "left")
    return out.select(
        "month",
        F.coalesce("active_customers", F.lit(0).cast("bigint")).alias("active_customers"),
        F.coalesce("mrr", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("mrr"),
    )


def mrr_movements(changes: DataFrame) -> DataFrame:
    """New, expansion, contraction and churned MRR for each month after the first."""
    spark = changes.sparkSession
    span = month_span(changes)
    if span is None:
        return spark.createDataFrame([], "month date, new_mrr decimal(20,2), expansion_mrr decimal(20,2), contraction_mrr decimal(20,2), churned_mrr decimal(20,2), net_change decimal(20,2)")
    states = monthly_states(changes, ("MonthlyCharges", "Churn"))
    w = Window.partitionBy("customerID").orderBy("month")
    vals = states.select("customerID", "month", _active_charge().alias("c"))
    moves = vals.select("month", "c", F.coalesce(F.lag("c").over(w), F.lit(0).cast(MONEY_SUM)).alias("p"))
    zero = F.lit(0).cast(MONEY_SUM)
    p, c = F.col("p"), F.col("c")
    agg = moves.filter(F.col("month") > F.lit(span[0])).groupBy("month").agg(
        F.sum(F.when((p == 0) & (c > 0), c).otherwise(zero)).alias("new_mrr"),
        F.sum(F.when((p > 0) & (c > p), c - p).otherwise(zero)).alias("expansion_mrr"),
        F.sum(F.when((c > 0) & (p > c), p - c).otherwise(zero)).alias("contraction_mrr"),
        F.sum(F.when((c == 0) & (p > 0), p).otherwise(zero)).alias("churned_mrr"),
    )
    spine = month_spine(spark, span).filter(F.col("month") > F.lit(span[0]))
    out = spine.join(agg, "month", "left")
    cols = ["new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr"]
    filled = out.select("month", *[F.coalesce(k, zero).cast(MONEY_SUM).alias(k) for k in cols])
    net = F.col("new_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    return filled.withColumn("net_change", net.cast(MONEY_SUM))


def _empty_components(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(0).cast("bigint").alias(c) for c in REVENUE_COMPONENTS])


def monthly_revenue_summary_history(changes: DataFrame) -> DataFrame:
    """The fifteen revenue KPIs at each month end, from the dimension of the state then."""
    spark = changes.sparkSession
    span = month_span(changes)
    spine = month_spine(spark, span)
    if span is None:
        return revenue_kpis(_empty_components(spine), keep=("month",))
    dim = dimension_of_states(monthly_states(changes))
    rows = dim.select("month", "next_month", *revenue_contributions(dim))
    totals = month_end_totals(rows, [], list(REVENUE_COMPONENTS), span[1])
    joined = spine.join(totals, "month", "left")
    counts = [c for c in REVENUE_COMPONENTS if c.endswith("_n") or c in ("n", "n_churned", "n_active")]
    filled = joined.select(
        "month",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) if c in counts else F.col(c) for c in REVENUE_COMPONENTS],
    )
    return revenue_kpis(filled, keep=("month",))


def contract_churn_history(changes: DataFrame) -> DataFrame:
    """Churn by contract type at each month end (types with customers then)."""
    span = month_span(changes)
    if span is None:
        return changes.sparkSession.createDataFrame([], "month date, contract_type string, total_customers bigint, churned_customers bigint, churn_rate_pct decimal(20,2)")
    dim = dimension_of_states(monthly_states(changes))
    rows = dim.select(
        "month",
        "next_month",
        "contract_type",
        F.lit(1).cast("bigint").alias("total_customers"),
        F.when(F.col("has_churned"), 1).otherwise(0).cast("bigint").alias("churned"),
    )
    totals = month_end_totals(rows, ["contract_type"], ["total_customers", "churned"], span[1])
    churned = F.when(F.col("churned") > 0, F.col("churned"))
    return totals.filter(F.col("total_customers") > 0).select(
        "month",
        "contract_type",
        "total_customers",
        churned.alias("churned_customers"),
        pct(churned, "total_customers").alias("churn_rate_pct"),
    )


def segment_churn_trend(changes: DataFrame, dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Churn rate for every value of each segment dimension at each month end.

    Each customer's state row contributes to one (dimension, value) group per
    dimension; groups are counted with running month-end totals, so a value
    appears for the months in which it has customers.  Values are raw (a NULL
    value is its own group), as in the single-dimension breakdown.
    """
    span = month_span(changes)
    if span is None:
        return changes.sparkSession.createDataFrame([], "month date, segment_dimension string, segment_value string, total_customers bigint, churned_customers bigint, churn_rate_pct decimal(20,2)")
    dim = dimension_of_states(monthly_states(changes))
    pairs = F.array(
        *[F.struct(F.lit(d).alias("segment_dimension"), F.col(d).cast("string").alias("segment_value")) for d in dimensions]
    )
    rows = dim.select(
        "month",
        "next_month",
        F.inline(pairs),
        F.lit(1).cast("bigint").alias("total_customers"),
        F.when(F.col("has_churned"), 1).otherwise(0).cast("bigint").alias("churned"),
    )
    totals = month_end_totals(rows, ["segment_dimension", "segment_value"], ["total_customers", "churned"], span[1])
    churned = F.when(F.col("churned") > 0, F.col("churned"))
    return totals.filter(F.col("total_customers") > 0).select(
        "month",
        "segment_dimension",
        "segment_value",
        "total_customers",
        churned.alias("churned_customers"),
        pct(churned, "total_customers").alias("churn_rate_pct"),
    )


def signup_cohort_retention(changes: DataFrame) -> DataFrame:
    """Share of each monthly sign-up cohort active at every later month end of the span."""
    span = month_span(changes)
    if span is None:
        return changes.sparkSession.createDataFrame([], "cohort_month date, months_since_signup int, cohort_size bigint, active_customers bigint, retention_pct decimal(20,2)")
    first = deduplicate_changes(changes, ("customerID", "changed_at", "op")).groupBy("customerID").agg(F.min(F.struct(*ORDER, "op")).alias("f"))
    cohort = first.filter(F.col("f.op") == "insert").select("customerID", utc_month("f.changed_at").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    states = monthly_states(changes, ("Churn",)).join(cohort, "customerID", "inner")
    rows = states.select(
        "month", "next_month", "cohort_month", F.when(is_active_state(), 1).otherwise(0).cast("bigint").alias("active_customers")
    )
    totals = month_end_totals(rows, ["cohort_month"], ["active_customers"], span[1])
    out = totals.join(sizes, "cohort_month", "inner")
    return out.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since_signup"),
        "cohort_size",
        "active_customers",
        pct("active_customers", "cohort_size").alias("retention_pct"),
    )


def risk_label_migration(changes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Counts of customers by churn risk label at ``start`` and at ``end``."""
    dim = dimension_of_states(states_at(changes, (start, end)), keep=("at",))

    def label(instant: datetime) -> Column:
        return F.max(F.when(F.col("at") == instant_literal(instant), F.col("churn_risk_label")))

    labels = dim.where("customer_id IS NOT NULL").groupBy("customer_id").agg(label(start).alias("from_label"), label(end).alias("to_label"))
    return labels.where("from_label IS NOT NULL AND to_label IS NOT NULL").groupBy("from_label", "to_label").agg(F.count(F.lit(1)).alias("customers"))


