"""The customer dimension: enriched subscribers with a surrogate key and a risk label."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.keys import surrogate_key
from churnwise.operators.cleaning import stamp

DIMENSION_COLUMNS = (
    "customer_sk",
    "customer_id",
    "gender",
    "is_senior_citizen",
    "has_partner",
    "has_dependents",
    "household_type",
    "tenure_months",
    "tenure_segment",
    "contract_type",
    "contract_length_months",
    "contract_term_label",
    "is_paperless_billing",
    "payment_method",
    "is_auto_pay",
    "has_phone_service",
    "has_multiple_lines",
    "has_internet_service",
    "internet_service_type",
    "has_online_security",
    "has_online_backup",
    "has_device_protection",
    "has_tech_support",
    "has_streaming_tv",
    "has_streaming_movies",
    "total_services_subscribed",
    "monthly_charges",
    "total_charges",
    "total_charges_imputed",
    "avg_monthly_spend",
    "monthly_charges_tier",
    "implied_annual_discount",
    "churn_risk_score",
    "churn_risk_label",
    "has_churned",
    "updated_at",
)


def churn_risk_label(score: Column) -> Column:
    """0-2 low, 3-5 medium, 6-8 high, 9 and up critical."""
    return F.when(score <= 2, "low").when(score <= 5, "medium").when(score <= 8, "high").otherwise("critical")


def customer_dimension(enriched: DataFrame, as_of: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One dimension row per enriched row; repeated raw rows stay repeated with equal keys."""
    extra = {
        "customer_sk": surrogate_key("customer_id"),
        "churn_risk_label": churn_risk_label(F.col("churn_risk_score")),
        "updated_at": stamp(as_of),
    }
    return enriched.select(*[extra[c].alias(c) if c in extra else F.col(c) for c in DIMENSION_COLUMNS], *keep)
