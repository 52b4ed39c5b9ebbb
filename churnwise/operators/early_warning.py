"""Early warning: the chance that an active customer leaves within the next months."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.text import is_malformed_number
from churnwise.functions.time import instant_literal
from churnwise.operators.changes import churn_transitions
from churnwise.operators.cleaning import stage_subscribers
from churnwise.operators.dimension import customer_dimension
from churnwise.operators.features import enrich_subscribers
from churnwise.operators.models import churn_pipeline, model_features
from churnwise.operators.snapshots import is_active_state, states_at

HORIZON_MONTHS = 3
PAST_WINDOWS = 4  # spans of the horizon's length before the chosen date that the model learns from


def months_from(instant: datetime, months: int) -> datetime:
    """An instant moved by calendar months in UTC; days beyond a month's end become its last."""
    utc = instant.astimezone(timezone.utc) if instant.tzinfo else instant.replace(tzinfo=timezone.utc)
    year, month = divmod(utc.year * 12 + utc.month - 1 + months, 12)
    return utc.replace(year=year, month=month + 1, day=min(utc.day, monthrange(year, month + 1)[1]))


def active_customers(changes: DataFrame, instants: Sequence[datetime]) -> DataFrame:
    """The dimension rows of the customers active just before each instant, which ``at`` names.

    A total charge that is no number counts as missing here, so that no active
    customer is left out.
    """
    last = states_at(changes, instants).filter(is_active_state())
    usable = last.withColumn("TotalCharges", F.when(~is_malformed_number("TotalCharges"), F.col("TotalCharges")))
    return customer_dimension(enrich_subscribers(stage_subscribers(usable, keep=("at",)), keep=("at",)), keep=("at",))


def churn_early_warning(changes: DataFrame, instant: datetime, months: int = HORIZON_MONTHS, windows: int = PAST_WINDOWS) -> DataFrame:
    """(customer_id, churn_probability) of every customer active at ``instant``, for the ``months`` that follow.

    The classifier learns from the same question asked at earlier dates, whose
    answers were known by ``instant``; later changes play no part.  All those dates
    teach who leaves first, and the last one sets how many do.  Where nobody or
    everybody left, each customer gets the share that did, and 0 without any
    earlier customers.
    """
    known = changes.filter(F.col("changed_at") < instant_literal(instant))
    starts = [months_from(instant, -months * window) for window in range(1, windows + 1)]  # each window ends where the one before it in this list starts

    def window_of(time: str) -> Column:
        return F.coalesce(*[F.when(F.col(time) >= instant_literal(start), window) for window, start in enumerate(starts, 1)])

    leavers = churn_transitions(known).select(F.col("customerID").alias("customer_id"), window_of("churned_at").alias("window"), F.lit(1.0).alias("left")).distinct()
    asked = model_features(active_customers(known, starts)).withColumn("window", window_of("at")).join(leavers, ["customer_id", "window"], "left")
    features = [c for c in asked.columns if c.startswith(("f_", "c_"))]
    lessons = asked.select(*features, F.coalesce("left", F.lit(0.0)).alias("label"), "window").persist()
    customers = active_customers(known, [instant])
    counts = {r["window"]: (r["churned"], r["stayed"]) for r in lessons.groupBy("window").agg(F.sum("label").alias("churned"), F.sum(1 - F.col("label")).alias("stayed")).collect()}
    churned, stayed = (sum(column) for column in zip((0.0, 0.0), *counts.values(), strict=True))
    if churned and stayed:
        scored = churn_pipeline().fit(lessons).transform(model_features(customers))
        lately = counts.get(1, (0.0, 0.0))
        trend = lately[0] * stayed / (lately[1] * churned) if all(lately) else 1.0
        chance = vector_to_array("probability")[1]
        found = scored.select("customer_id", F.round(chance * trend / (1 - chance + chance * trend), 9).alias("churn_probability"))
    else:
        found = customers.select("customer_id", F.lit(churned / (churned + stayed or 1.0)).alias("churn_probability"))
    lessons.unpersist()
    return found
