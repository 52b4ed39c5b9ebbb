"""Customer features derived from the staged subscribers, including the churn risk score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.config import AUTOMATIC_PAYMENT_METHODS, DEFAULT_CONFIG, ChurnConfig, SERVICES
from churnwise.functions.numeric import ratio, round_dec
from churnwise.operators.cleaning import STAGED_COLUMNS

FEATURE_COLUMNS = (
    "tenure_segment",
    "contract_length_months",
    "contract_term_label",
    "is_auto_pay",
    "total_charges_imputed",
    "avg_monthly_spend",
    "implied_annual_discount",
    "total_services_subscribed",
    "household_type",
    "churn_risk_score",
    "monthly_charges_tier",
)

ENRICHED_COLUMNS = STAGED_COLUMNS + FEATURE_COLUMNS


def tenure_segment(tenure: Column) -> Column:
    """0 new, 1-12 early, 13-24 developing, 25-48 established, anything else (NULL too) loyal."""
    return (
        F.when(tenure == 0, "new")
        .when(tenure.between(1, 12), "early")
        .when(tenure.between(13, 24), "developing")
        .when(tenure.between(25, 48), "established")
        .otherwise("loyal")
    )


def contract_length_months(contract: Column) -> Column:
    """Contract term in months: 1, 12 or 24; NULL for an unknown contract."""
    return (
        F.when(contract == "month-to-month", 1)
        .when(contract == "one year", 12)
        .when(contract == "two year", 24)
        .cast(T.IntegerType())
    )


def contract_term_label(contract: Column) -> Column:
    """short-term, medium-term or long-term; NULL for an unknown contract."""
    return (
        F.when(contract == "month-to-month", "short-term")
        .when(contract == "one year", "medium-term")
        .when(contract == "two year", "long-term")
    )


def is_auto_pay(payment: Column) -> Column:
    """True for the automatic methods; NULL and anything else false."""
    return F.coalesce(payment.isin(*AUTOMATIC_PAYMENT_METHODS), F.lit(False))


def household_type(partner: Column, dependents: Column) -> Column:
    """family, couple, single_parent or single from the partner and dependents flags."""
    return (
        F.when(partner & dependents, "family")
        .when(partner, "couple")
        .when(dependents, "single_parent")
        .otherwise("single")
    )


def service_count(flags: list[str]) -> Column:
    """Number of true flags; NULL counts as 0."""
    total = F.lit(0)
    for f in flags:
        total = total + F.when(F.col(f), 1).otherwise(0)
    return total.cast(T.IntegerType())


def churn_risk_score(config: ChurnConfig = DEFAULT_CONFIG) -> Column:
    """Additive rule score, 0-11; a rule whose condition is NULL scores 0."""
    contract = F.col("contract_type")
    payment = F.col("payment_method")
    rules = [
        F.when(contract == "month-to-month", 3).when(contract == "one year", 1).otherwise(0),
        F.when(F.col("tenure_months") < F.lit(config.short_tenure_threshold), 2).otherwise(0),
        F.when(
            F.col("monthly_charges") > F.lit(config.high_charge_threshold).cast(T.DecimalType(12, 2)), 2
        ).otherwise(0),
        F.when(F.col("has_online_security").eqNullSafe(True), 0).otherwise(1),
        F.when(F.col("has_tech_support").eqNullSafe(True), 0).otherwise(1),
        F.when(payment.isNotNull() & ~payment.isin(*AUTOMATIC_PAYMENT_METHODS), 1).otherwise(0),
        F.when((F.col("is_senior_citizen") == 1) & (F.col("internet_service_type") == "fiber optic"), 1).otherwise(0),
    ]
    total = rules[0]
    for r in rules[1:]:
        total = total + r
    return total.cast(T.IntegerType())


def monthly_charges_tier(charge: Column) -> Column:
    """Under 35 low, under 65 medium, under 90 high, anything else (NULL too) premium."""
    return F.when(charge < 35, "low").when(charge < 65, "medium").when(charge < 90, "high").otherwise("premium")


def impute_total_charges(total: Column, monthly: Column) -> Column:
    """The lifetime total, or the monthly charge when the total is NULL (whatever the tenure)."""
    return F.coalesce(total, monthly)


def avg_monthly_spend(imputed: Column, tenure: Column) -> Column:
    """Imputed total / tenure, 2 places; NULL at tenure 0 or NULL."""
    return round_dec(ratio(imputed, tenure), 2)


def implied_annual_discount(monthly: Column, imputed: Column) -> Column:
    """12 x monthly charge - imputed total, 2 places (negative after about a year)."""
    return round_dec(F.lit(12) * monthly - imputed, 2)


def feature_columns(config: ChurnConfig = DEFAULT_CONFIG) -> list[Column]:
    """The eleven feature columns, in order."""
    tenure = F.col("tenure_months")
    monthly = F.col("monthly_charges")
    imputed = impute_total_charges(F.col("total_charges"), monthly)
    cols = {
        "tenure_segment": tenure_segment(tenure),
        "contract_length_months": contract_length_months(F.col("contract_type")),
        "contract_term_label": contract_term_label(F.col("contract_type")),
        "is_auto_pay": is_auto_pay(F.col("payment_method")),
        "total_charges_imputed": imputed.cast(T.DecimalType(10, 2)),
        "avg_monthly_spend": avg_monthly_spend(imputed, tenure),
        "implied_annual_discount": implied_annual_discount(monthly, imputed),
        "total_services_subscribed": service_count([flag for _, flag in SERVICES]),
        "household_type": household_type(F.col("has_partner"), F.col("has_dependents")),
        "churn_risk_score": churn_risk_score(config),
        "monthly_charges_tier": monthly_charges_tier(monthly),
    }
    return [cols[name].alias(name) for name in FEATURE_COLUMNS]


def enrich_subscribers(
    staged: DataFrame, config: ChurnConfig = DEFAULT_CONFIG, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The 22 staged business columns (load stamp dropped) plus eleven features, then ``keep``."""
    return staged.select(*STAGED_COLUMNS, *feature_columns(config), *keep)
