"""Staging: clean and type the raw subscriber records.

One staged row per raw row; nothing is deduplicated.  Rows whose total-charges
text is not a number are set aside in a quarantine relation with a reason,
instead of failing the whole job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.text import is_malformed_number, norm, yes_flag

MONEY = T.DecimalType(10, 2)

STAGED_COLUMNS = (
    "customer_id",
    "gender",
    "is_senior_citizen",
    "has_partner",
    "has_dependents",
    "tenure_months",
    "contract_type",
    "is_paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
    "has_phone_service",
    "has_multiple_lines",
    "internet_service_type",
    "has_internet_service",
    "has_online_security",
    "has_online_backup",
    "has_device_protection",
    "has_tech_support",
    "has_streaming_tv",
    "has_streaming_movies",
    "has_churned",
)

# Raw add-on column -> staged flag.  Each is NULL for customers without internet.
ADDON_SOURCES = (
    ("OnlineSecurity", "has_online_security"),
    ("OnlineBackup", "has_online_backup"),
    ("DeviceProtection", "has_device_protection"),
    ("TechSupport", "has_tech_support"),
    ("StreamingTV", "has_streaming_tv"),
    ("StreamingMovies", "has_streaming_movies"),
)

MALFORMED_TOTAL, TOO_LARGE_TOTAL = "malformed_total_charges", "total_charges_too_large"


def stamp(as_of: datetime | None) -> Column:
    """The processing time, or a pinned instant for reproducible output."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def tristate_flag(c: Column | str) -> Column:
    """``yes`` true, ``no`` false, anything else (NULL included) NULL."""
    n = norm(c)
    return F.when(n == "yes", True).when(n == "no", False)


def parse_money(c: Column | str) -> Column:
    """Space-trimmed text as a two-place decimal; blank text is NULL.

    The cast is strict (ANSI), so text that is not a number must be quarantined
    first; ``quarantine_reason`` finds it.
    """
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.nullif(t, F.lit("")).cast(MONEY)


def quarantine_reason(raw: DataFrame) -> Column:
    """Why a raw row's total charges can't be typed; NULL if they can."""
    text = F.trim(raw["TotalCharges"])
    too_large = (text != "") & text.try_cast(MONEY).isNull()
    return F.when(is_malformed_number(raw["TotalCharges"]), MALFORMED_TOTAL).when(too_large, TOO_LARGE_TOTAL)


def quarantine_subscribers(raw: DataFrame) -> DataFrame:
    """Raw rows that staging cannot type, with the reason; repeats kept."""
    return raw.select("customerID", "TotalCharges", quarantine_reason(raw).alias("reason")).where("reason IS NOT NULL")


def internet_service_type(c: Column | str) -> Column:
    """Normalized internet type; ``no`` becomes NULL."""
    return F.nullif(norm(c), F.lit("no"))


def has_internet_service(c: Column | str) -> Column:
    """False only for ``no``; NULL and any other text mean the customer has internet."""
    return ~norm(c).eqNullSafe(F.lit("no"))


def gated_addon_flag(gate: Column | str, addon: Column | str) -> Column:
    """An add-on flag that is NULL when internet is ``no``, else true only for ``yes``."""
    return F.when(has_internet_service(gate), yes_flag(addon))


def stage_columns(raw: DataFrame) -> list[Column]:
    """The 22 typed business columns of a staged subscriber, in order.

    Renames keep values (the id is not trimmed); labels are normalized; yes/no
    text becomes flags; charges become two-place decimals.
    """
    addons = {flag: gated_addon_flag("InternetService", src) for src, flag in ADDON_SOURCES}
    cols = {
        "customer_id": F.col("customerID"),
        "gender": norm("gender"),
        "is_senior_citizen": F.col("SeniorCitizen"),
        "has_partner": yes_flag("Partner"),
        "has_dependents": yes_flag("Dependents"),
        "tenure_months": F.col("tenure"),
        "contract_type": norm("Contract"),
        "is_paperless_billing": yes_flag("PaperlessBilling"),
        "payment_method": norm("PaymentMethod"),
        "monthly_charges": F.col("MonthlyCharges").cast(MONEY),
        "total_charges": parse_money("TotalCharges"),
        "has_phone_service": yes_flag("PhoneService"),
        "has_multiple_lines": tristate_flag("MultipleLines"),
        "internet_service_type": internet_service_type("InternetService"),
        "has_internet_service": has_internet_service("InternetService"),
        **addons,
        "has_churned": yes_flag("Churn"),
    }
    return [cols[name].alias(name) for name in STAGED_COLUMNS]


def stage_subscribers(raw: DataFrame, as_of: datetime | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed staged subscribers (22 columns plus ``_loaded_at``), quarantined rows left out.

    Columns named in ``keep`` are carried through after the staged columns.
    """
    return raw.filter(quarantine_reason(raw).isNull()).select(
        *stage_columns(raw), stamp(as_of).alias("_loaded_at"), *keep
    )
