"""Further churn and revenue breakdowns over the customer dimension, the fact and the raw extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import AT_RISK_LABELS, SERVICES
from churnwise.functions.numeric import mean_of, pct
from churnwise.operators.dimension import churn_risk_label
from churnwise.schema import RAW_COLUMNS, SUBSCRIBER_SCHEMA

MONEY_SUM = T.DecimalType(20, 2)


def churned() -> Column:
    """The churn flag column."""
    return F.col("has_churned")


def churn_counts() -> list[Column]:
    """Row count and churned count of a group."""
    return [F.count(F.lit(1)).alias("customers"), F.count_if(churned()).alias("churned")]


def churn_by_segment_pairs(dim: DataFrame) -> DataFrame:
    """Churn and active MRR per (contract type, internet service type) pair present."""
    agg = dim.groupBy("contract_type", "internet_service_type").agg(
        *churn_counts(),
        F.coalesce(F.sum(F.when(~churned(), F.col("monthly_charges"))), F.lit(0)).cast(MONEY_SUM).alias("mrr"),
    )
    return agg.select(
        "contract_type", "internet_service_type", "customers", "churned",
        pct("churned", "customers").alias("churn_rate_pct"), "mrr",
    )


CUBE_COLUMNS = ("contract_type", "tenure_segment", "churn_risk_label")


def churn_cube(dim: DataFrame) -> DataFrame:
    """Churn for every subset of contract type, tenure segment and risk label (a data cube).

    ``level`` is Spark's grouping id: bit 4 set when contract type is rolled up,
    2 for tenure segment and 1 for risk label, so a real NULL value and a
    rolled-up column stay apart.
    """
    agg = dim.cube(*CUBE_COLUMNS).agg(F.grouping_id().alias("level"), *churn_counts())
    return agg.select(
        F.col("level").cast("int").alias("level"), *CUBE_COLUMNS, "customers", "churned",
        pct("churned", "customers").alias("churn_rate_pct"),
    )


def top_revenue_lost_churners(fact: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` churn events with the largest estimated contract revenue lost, ranked."""
    order = [F.col("estimated_contract_revenue_lost").desc(), F.col("customer_id").asc_nulls_last()]
    top = fact.filter(F.col("estimated_contract_revenue_lost").isNotNull()).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "customer_id", "contract_at_churn", "estimated_contract_revenue_lost")


def churn_rate_by_tenure_month(dim: DataFrame) -> DataFrame:
    """Churn rate for each tenure in months (NULL and out-of-range tenures as they are)."""
    agg = dim.groupBy("tenure_months").agg(*churn_counts())
    return agg.select("tenure_months", "customers", "churned", pct("churned", "customers").alias("churn_rate_pct"))


def risk_score_calibration(dim: DataFrame) -> DataFrame:
    """Observed churn per rule score, with the share of customers at this score or above.

    The cumulative share runs over at most twelve score rows, so its window
    needs no partitioning.
    """
    agg = dim.groupBy("churn_risk_score").agg(*churn_counts())
    above = Window.orderBy(F.col("churn_risk_score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everyone = Window.partitionBy()
    return agg.select(
        "churn_risk_score",
        churn_risk_label(F.col("churn_risk_score")).alias("churn_risk_label"),
        "customers",
        "churned",
        pct("churned", "customers").alias("churn_rate_pct"),
        pct(F.sum("customers").over(above), F.sum("customers").over(everyone)).alias("cumulative_share_pct"),
    )


def bundle_code() -> F.Column:
    """Nine characters '1'/'0', one per service flag in service order (NULL gives '0')."""
    return F.concat(*[F.when(F.col(flag), "1").otherwise("0") for _, flag in SERVICES])


def service_bundle_churn(dim: DataFrame) -> DataFrame:
    """Churn and mean charge per exact combination of the nine services."""
    charge = F.col("monthly_charges")
    agg = dim.groupBy(bundle_code().alias("bundle")).agg(
        *churn_counts(), F.sum(charge).alias("_cs"), F.count(charge).alias("_cn")
    )
    return agg.select(
        "bundle", "customers", "churned", pct("churned", "customers").alias("churn_rate_pct"),
        mean_of("_cs", "_cn", 2).alias("avg_monthly_charges"),
    )


def duplicate_subscriber_report(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once in the extract, with copies, distinct versions and conflict flag.

    Distinct versions compare all 21 columns with NULL equal to NULL (a struct
    is never NULL, and grouping treats NULL fields as equal).  Exact repeated
    rows collapse in the partial aggregate before any shuffle.
    """
    row = F.struct(*RAW_COLUMNS)
    agg = raw.filter(F.col("customerID").isNotNull()).groupBy("customerID").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(row).alias("versions")
    )
    return agg.filter(F.col("copies") >= 2).select(
        "customerID", "copies", "versions", (F.col("versions") > 1).alias("conflicting")
    )


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and longest text for each of the 21 raw columns.

    Each row is unpivoted to (column, value as text); the partial aggregate
    collapses repeated pairs, so low-cardinality labels cost almost nothing to
    shuffle.  Decimals compare by value (their text is canonical at a fixed scale).
    """
    text_cols = {f.name for f in SUBSCRIBER_SCHEMA.fields if isinstance(f.dataType, T.StringType)}
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in RAW_COLUMNS]
    )
    per_value = raw.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("_len"),
    )
    is_text = F.col("column_name").isin(*sorted(text_cols))
    order = F.array_position(F.array(*[F.lit(c) for c in RAW_COLUMNS]), F.col("column_name"))
    every = raw.sparkSession.createDataFrame([(c,) for c in RAW_COLUMNS], "column_name string")
    return every.join(per_column, "column_name", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")],
        F.when(is_text, F.col("_len")).cast("int").alias("max_length"),
    ).orderBy(order)


def retention_target_list(dim: DataFrame) -> DataFrame:
    """Active customers labelled high or critical risk, highest charge first."""
    rows = dim.filter(~churned() & F.col("churn_risk_label").isin(*AT_RISK_LABELS))
    return rows.select(
        "customer_id", "customer_sk", "churn_risk_score", "churn_risk_label", "contract_type", "monthly_charges"
    ).orderBy(
        F.col("monthly_charges").desc_nulls_last(),
        F.col("churn_risk_score").desc(),
        F.col("customer_id").asc_nulls_last(),
    )


def survival_curve(dim: DataFrame) -> DataFrame:
    """Kaplan-Meier retention over tenure months for each contract type.

    Per (contract, tenure) counts come from one aggregate; the number at risk
    and the running product then need at most one row per tenure value per
    contract in a window.
    """
    rows = dim.filter(F.col("tenure_months").isNotNull() & (F.col("tenure_months") >= 0))
    per_t = rows.groupBy("contract_type", "tenure_months").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(churned()).alias("churned")
    )
    from_t = Window.partitionBy("contract_type").orderBy(F.col("tenure_months").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_risk = per_t.withColumn("at_risk", F.sum("n").over(from_t))
    upto_t = Window.partitionBy("contract_type").orderBy("tenure_months").rowsBetween(Window.unboundedPreceding, 0)
    step = F.lit(1.0) - F.col("churned").cast("double") / F.col("at_risk").cast("double")
    return with_risk.select(
        "contract_type",
        "tenure_months",
        F.col("at_risk").cast("bigint").alias("at_risk"),
        F.col("churned").cast("bigint").alias("churned"),
        F.product(step).over(upto_t).alias("survival"),
    )


def revenue_lost_by_segment(fact: DataFrame) -> DataFrame:
    """Churn events and revenue lost per (contract at churn, tenure segment at churn)."""
    return fact.groupBy("contract_at_churn", "tenure_segment_at_churn").agg(
        F.count(F.lit(1)).alias("churn_events"),
        F.sum("monthly_revenue_lost").cast(MONEY_SUM).alias("monthly_revenue_lost"),
        F.sum("estimated_contract_revenue_lost").cast(MONEY_SUM).alias("contract_revenue_lost"),
        F.sum("lifetime_revenue").cast(MONEY_SUM).alias("lifetime_revenue"),
    )


def stratified_sample(dim: DataFrame, fraction: float = 0.01, seed: int = 42, stratum: str = "contract_type") -> DataFrame:
    """Keep each row independently with ``fraction`` (the same in every stratum).

    Equal rows are counted and their copies numbered; a hash of the values, the
    copy's number and the seed decides, so the same rows are kept however the
    input is split into partitions.
    """
    columns = ["customer_id", "customer_sk", stratum, "churn_risk_label", "has_churned", "monthly_charges"]
    copies = dim.groupBy(*columns).count().withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
    drawn = F.pmod(F.xxhash64(*columns, "copy", F.lit(seed)), F.lit(1_000_000_007))
    return copies.filter(drawn < F.lit(fraction * 1_000_000_007)).select(*columns)
