"""The analytics reports over the customer dimension.

Each report is one scan of the dimension feeding one partial + final hash
aggregate: the six segment breakdowns are generated per row with ``inline``
(an Expand-like generator) and aggregated together, the nine services are
unpivoted the same way, and the revenue KPIs come from one global aggregate of
additive components (sums and counts) that a later step turns into rates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import ADDON_FLAGS, AT_RISK_LABELS, SEGMENT_DIMENSIONS, SERVICES
from churnwise.functions.keys import surrogate_key
from churnwise.functions.numeric import mean_of, money_pct, pct, ratio, round_dec
from churnwise.operators.cleaning import stamp



def churned() -> Column:
    """The churn flag column."""
    return F.col("has_churned")


def churned_or_null() -> Column:
    """1 per churned row, so that a sum over a group with no churners is NULL."""
    return F.when(churned(), 1)


# ---------------------------------------------------------------- segments


def segment_churn(dim: DataFrame, dimension: str = "contract_type") -> DataFrame:
    """Churn rate per value of one dimension column; NULL is its own value."""
    if dimension not in SEGMENT_DIMENSIONS:
        raise ValueError(f"unknown segment dimension {dimension!r}")
    agg = dim.groupBy(F.col(dimension).cast("string").alias("segment_value")).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum(churned_or_null()).cast("bigint").alias("churned_customers"),
    )
    return agg.select(
        "segment_value",
        "total_customers",
        "churned_customers",
        pct("churned_customers", "total_customers").alias("churn_rate_pct"),
    )


SEGMENT_REPORT_COLUMNS = (
    "segment_sk",
    "segment_dimension",
    "segment_value",
    "total_customers",
    "churned_customers",
    "retained_customers",
    "churn_rate_pct",
    "retention_rate_pct",
    "avg_monthly_charges",
    "avg_tenure_months",
    "avg_services",
    "updated_at",
)


def churn_by_segment(
    dim: DataFrame, dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS, as_of: datetime | None = None
) -> DataFrame:
    """Churn, retention and averages for every value of each dimension, stacked.

    Grouping is on the dimension name and the raw value, so a NULL value is a
    group of its own.  A NULL internet type is labelled ``none`` only after
    grouping, which can give two rows with the same label and key.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(d).alias("segment_dimension"), F.col(d).cast("string").alias("raw_value"))
            for d in dimensions
        ]
    )
    charge = F.col("monthly_charges")
    tenure = F.col("tenure_months")
    services = F.col("total_services_subscribed")
    agg = (
        dim.select(F.inline(pairs), churned(), charge, tenure, services)
        .groupBy("segment_dimension", "raw_value")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum(churned_or_null()).cast("bigint").alias("churned_customers"),
            F.sum(charge).alias("charge_sum"),
            F.count(charge).alias("charge_n"),
            F.sum(tenure).alias("tenure_sum"),
            F.count(tenure).alias("tenure_n"),
            F.sum(services).alias("services_sum"),
            F.count(services).alias("services_n"),
        )
    )
    return segment_rates(agg, as_of)


def segment_rates(agg: DataFrame, as_of: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The segment report's columns from the counts and sums of each value, carrying ``keep``."""
    value = F.when(
        (F.col("segment_dimension") == "internet_service_type") & F.col("raw_value").isNull(), F.lit("none")
    ).otherwise(F.col("raw_value"))
    rate = pct("churned_customers", "total_customers")
    return agg.select(
        surrogate_key("segment_dimension", value).alias("segment_sk"),
        "segment_dimension",
        value.alias("segment_value"),
        "total_customers",
        "churned_customers",
        (F.col("total_customers") - F.col("churned_customers")).alias("retained_customers"),
        rate.alias("churn_rate_pct"),
        round_dec(F.lit(100) - rate, 2).alias("retention_rate_pct"),
        mean_of("charge_sum", "charge_n", 2).alias("avg_monthly_charges"),
        mean_of("tenure_sum", "tenure_n", 1).alias("avg_tenure_months"),
        mean_of("services_sum", "services_n", 2).alias("avg_services"),
        stamp(as_of).alias("updated_at"),
        *keep,
    )


def rank_segments(segments: DataFrame) -> DataFrame:
    """Dimension, then churn rate descending with NULL first, then value."""
    return segments.orderBy(
        F.col("segment_dimension").asc_nulls_last(),
        F.col("churn_rate_pct").desc_nulls_first(),
        F.col("segment_value").asc_nulls_last(),
    )


# ---------------------------------------------------------------- services


def service_flag(flag: str) -> Column:
    """1 / 0 for a service flag; add-ons count NULL as 0, other flags keep NULL."""
    v = F.col(flag).cast(T.IntegerType())
    return F.coalesce(v, F.lit(0)) if flag in ADDON_FLAGS else v


def service_flags_long(dim: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Nine rows per dimension row, one per service, with a 1/0 ``has_service`` flag, carrying ``keep``."""
    rows = F.array(
        *[F.struct(F.lit(name).alias("service_name"), service_flag(flag).alias("has_service")) for name, flag in SERVICES]
    )
    return dim.select("customer_id", "has_churned", "monthly_charges", F.inline(rows), *keep)


SERVICE_REPORT_COLUMNS = (
    "service_name",
    "total_customers",
    "customers_with_service",
    "adoption_rate_pct",
    "churn_rate_with_service_pct",
    "churn_rate_without_service_pct",
    "churn_rate_delta_pct",
    "avg_monthly_charges_with_service",
    "avg_monthly_charges_without_service",
    "updated_at",
)


def service_adoption(dim: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per service: adoption, and churn rate and mean charge with and without it.

    An unknown flag (NULL multiple-lines) counts in the total but on neither side.
    """
    flag = F.col("has_service")
    charge = F.col("monthly_charges")
    with_, without = flag == 1, flag == 0
    agg = (
        service_flags_long(dim)
        .groupBy("service_name")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.count_if(with_).alias("customers_with_service"),
            F.count_if(with_ & churned()).alias("churned_with"),
            F.count_if(without).alias("customers_without_service"),
            F.count_if(without & churned()).alias("churned_without"),
            F.sum(F.when(with_, charge)).alias("charge_with_sum"),
            F.count(F.when(with_, charge)).alias("charge_with_n"),
            F.sum(F.when(without, charge)).alias("charge_without_sum"),
            F.count(F.when(without, charge)).alias("charge_without_n"),
        )
    )
    return service_rates(agg, as_of)


def service_rates(agg: DataFrame, as_of: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The service report's columns from the counts and sums of each service, carrying ``keep``."""
    rate_with = pct("churned_with", "customers_with_service")
    rate_without = pct("churned_without", "customers_without_service")
    return agg.select(
        "service_name",
        "total_customers",
        "customers_with_service",
        pct("customers_with_service", "total_customers").alias("adoption_rate_pct"),
        rate_with.alias("churn_rate_with_service_pct"),
        rate_without.alias("churn_rate_without_service_pct"),
        round_dec(rate_with - rate_without, 2).alias("churn_rate_delta_pct"),
        mean_of("charge_with_sum", "charge_with_n", 2).alias("avg_monthly_charges_with_service"),
        mean_of("charge_without_sum", "charge_without_n", 2).alias("avg_monthly_charges_without_service"),
        stamp(as_of).alias("updated_at"),
        *keep,
    )


def rank_services(services: DataFrame) -> DataFrame:
    """Churn delta ascending with NULL last, then service name."""
    return services.orderBy(F.col("churn_rate_delta_pct").asc_nulls_last(), F.col("service_name").asc())


# ---------------------------------------------------------------- revenue

REVENUE_KPI_COLUMNS = (
    "total_customers",
    "total_churned",
    "total_active",
    "gross_mrr",
    "active_mrr",
    "churned_mrr",
    "mrr_at_risk",
    "pct_mrr_at_risk",
    "avg_ltv",
    "avg_churned_ltv",
    "avg_active_ltv",
    "overall_churn_rate_pct",
    "avg_tenure_months",
    "avg_churned_tenure_months",
    "approx_monthly_churn_rate_pct",
)

# Additive components of the revenue KPIs: per dimension row a value, summed.
REVENUE_COMPONENTS = (
    "n",
    "n_churned",
    "n_active",
    "charge_sum",
    "charge_n",
    "active_charge_sum",
    "active_charge_n",
    "churned_charge_sum",
    "churned_charge_n",
    "at_risk_sum",
    "ltv_sum",
    "ltv_n",
    "churned_ltv_sum",
    "churned_ltv_n",
    "active_ltv_sum",
    "active_ltv_n",
    "tenure_sum",
    "tenure_n",
    "churned_tenure_sum",
    "churned_tenure_n",
)

_MONEY_SUM = T.DecimalType(20, 2)


def revenue_contributions(dim: DataFrame) -> list[Column]:
    """Per-row values whose sums are the revenue components (NULL values add nothing).

    Sums of money stay decimal(20,2), counts are bigint; having them per row
    lets a history job add and retract a customer's contribution.
    """
    charge = F.col("monthly_charges")
    ltv = F.col("total_charges_imputed")
    tenure = F.col("tenure_months")
    active = ~churned()
    at_risk = active & F.col("churn_risk_label").isin(*AT_RISK_LABELS)

    def cnt(c: Column) -> Column:
        return F.when(c, 1).otherwise(0).cast("bigint")

    def money(c: Column) -> Column:
        return c.cast(_MONEY_SUM)

    values = {
        "n": F.lit(1).cast("bigint"),
        "n_churned": cnt(churned()),
        "n_active": cnt(active),
        "charge_sum": money(charge),
        "charge_n": cnt(charge.isNotNull()),
        "active_charge_sum": money(F.when(active, charge)),
        "active_charge_n": cnt(active & charge.isNotNull()),
        "churned_charge_sum": money(F.when(churned(), charge)),
        "churned_charge_n": cnt(churned() & charge.isNotNull()),
        "at_risk_sum": money(F.when(at_risk, charge).otherwise(F.lit(0))),
        "ltv_sum": money(ltv),
        "ltv_n": cnt(ltv.isNotNull()),
        "churned_ltv_sum": money(F.when(churned(), ltv)),
        "churned_ltv_n": cnt(churned() & ltv.isNotNull()),
        "active_ltv_sum": money(F.when(active, ltv)),
        "active_ltv_n": cnt(active & ltv.isNotNull()),
        "tenure_sum": tenure.cast("bigint"),
        "tenure_n": cnt(tenure.isNotNull()),
        "churned_tenure_sum": F.when(churned(), tenure).cast("bigint"),
        "churned_tenure_n": cnt(churned() & tenure.isNotNull()),
    }
    return [values[c].alias(c) for c in REVENUE_COMPONENTS]


def revenue_component_aggs() -> list[Column]:
    """Sums of the per-row contributions; count components become 0 on empty input."""
    out = []
    for c in REVENUE_COMPONENTS:
        s = F.sum(c)
        if c.endswith("_n") or c in ("n", "n_churned", "n_active"):
            s = F.coalesce(s, F.lit(0).cast("bigint"))
        out.append(s.alias(c))
    return out


def revenue_kpis(components: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fifteen revenue KPIs from summed components.

    A money sum with no non-NULL value is NULL; so is ``mrr_at_risk`` on empty
    input.  Rates and means divide exact decimals and round once; the monthly
    churn rate divides the already rounded churn rate and mean tenure.
    """
    c = F.col

    def nn_sum(total: str, n: str) -> Column:
        return F.when(c(n) > 0, c(total)).cast(_MONEY_SUM)

    churn_rate = pct("n_churned", "n")
    avg_tenure = mean_of("tenure_sum", "tenure_n", 1)
    active_mrr = nn_sum("active_charge_sum", "active_charge_n")
    mrr_at_risk = F.when(c("n") > 0, F.coalesce(c("at_risk_sum"), F.lit(0))).cast(_MONEY_SUM)
    kpis = {
        "total_customers": c("n"),
        "total_churned": F.when(c("n") > 0, c("n_churned")),
        "total_active": F.when(c("n") > 0, c("n_active")),
        "gross_mrr": nn_sum("charge_sum", "charge_n"),
        "active_mrr": active_mrr,
        "churned_mrr": nn_sum("churned_charge_sum", "churned_charge_n"),
        "mrr_at_risk": mrr_at_risk,
        "pct_mrr_at_risk": money_pct(mrr_at_risk, active_mrr),
        "avg_ltv": mean_of("ltv_sum", "ltv_n", 2),
        "avg_churned_ltv": mean_of("churned_ltv_sum", "churned_ltv_n", 2),
        "avg_active_ltv": mean_of("active_ltv_sum", "active_ltv_n", 2),
        "overall_churn_rate_pct": churn_rate,
        "avg_tenure_months": avg_tenure,
        "avg_churned_tenure_months": mean_of("churned_tenure_sum", "churned_tenure_n", 1),
        "approx_monthly_churn_rate_pct": round_dec(ratio(churn_rate, avg_tenure), 4),
    }
    return components.select(*keep, *[kpis[k].cast(_kpi_type(k)).alias(k) for k in REVENUE_KPI_COLUMNS])


def _kpi_type(name: str) -> T.DataType:
    if name in ("total_customers", "total_churned", "total_active"):
        return T.LongType()
    if name in ("avg_tenure_months", "avg_churned_tenure_months"):
        return T.DecimalType(20, 1)
    if name == "approx_monthly_churn_rate_pct":
        return T.DecimalType(20, 4)
    return T.DecimalType(20, 2)


def revenue_summary(dim: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Exactly one row of revenue KPIs over the whole dimension, with a stamp."""
    components = dim.select(*revenue_contributions(dim)).agg(*revenue_component_aggs())
    return revenue_kpis(components).withColumn("updated_at", stamp(as_of))


def revenue_summary_by(dim: DataFrame, group: str) -> DataFrame:
    """The revenue KPIs per value of one column (NULL a value), without a stamp."""
    components = dim.select(F.col(group), *revenue_contributions(dim)).groupBy(group).agg(*revenue_component_aggs())
    return revenue_kpis(components, keep=(group,))
