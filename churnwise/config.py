"""Business parameters and the fixed vocabularies the jobs use."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class ChurnConfig:
    """Thresholds of the rule-based churn risk score.

    A monthly charge strictly above ``high_charge_threshold`` earns 2 points and a
    tenure strictly below ``short_tenure_threshold`` months earns 2 points.
    """

    high_charge_threshold: Decimal = Decimal("70")
    short_tenure_threshold: int = 12


DEFAULT_CONFIG = ChurnConfig()

# Columns of the customer dimension that the segment report breaks churn down by.
SEGMENT_DIMENSIONS = (
    "contract_type",
    "tenure_segment",
    "internet_service_type",
    "monthly_charges_tier",
    "payment_method",
    "churn_risk_label",
)

# The nine services a subscriber can hold, as (service name, dimension flag).
SERVICES = (
    ("phone_service", "has_phone_service"),
    ("multiple_lines", "has_multiple_lines"),
    ("internet_service", "has_internet_service"),
    ("online_security", "has_online_security"),
    ("online_backup", "has_online_backup"),
    ("device_protection", "has_device_protection"),
    ("tech_support", "has_tech_support"),
    ("streaming_tv", "has_streaming_tv"),
    ("streaming_movies", "has_streaming_movies"),
)

# Add-on services that only exist with internet; a NULL flag counts as "without".
ADDON_FLAGS = (
    "has_online_security",
    "has_online_backup",
    "has_device_protection",
    "has_tech_support",
    "has_streaming_tv",
    "has_streaming_movies",
)

# Payment methods that charge automatically (normalized text).
AUTOMATIC_PAYMENT_METHODS = ("bank transfer (automatic)", "credit card (automatic)")

# Risk labels that put a customer's monthly revenue "at risk".
AT_RISK_LABELS = ("high", "critical")

# Text hashed in place of a NULL key field, so surrogate keys are never NULL.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
