"""Declared schemas of the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 subscriber attributes, in source order, after the customer id.
RAW_ATTRIBUTES = (
    "gender",
    "SeniorCitizen",
    "Partner",
    "Dependents",
    "tenure",
    "PhoneService",
    "MultipleLines",
    "InternetService",
    "OnlineSecurity",
    "OnlineBackup",
    "DeviceProtection",
    "TechSupport",
    "StreamingTV",
    "StreamingMovies",
    "Contract",
    "PaperlessBilling",
    "PaymentMethod",
    "MonthlyCharges",
    "TotalCharges",
    "Churn",
)

RAW_COLUMNS = ("customerID",) + RAW_ATTRIBUTES

_ATTRIBUTE_TYPES = {
    "SeniorCitizen": T.IntegerType(),
    "tenure": T.IntegerType(),
    "MonthlyCharges": T.DecimalType(10, 2),
}


def _attribute_fields() -> list[T.StructField]:
    return [T.StructField(c, _ATTRIBUTE_TYPES.get(c, T.StringType()), True) for c in RAW_ATTRIBUTES]


SUBSCRIBER_SCHEMA = T.StructType([T.StructField("customerID", T.StringType(), True)] + _attribute_fields())

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("customerID", T.StringType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("source_system", T.StringType(), True),
    ]
    + _attribute_fields()
)

CHANGE_COLUMNS = tuple(f.name for f in CHANGE_SCHEMA.fields)

QUALITY_RULE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType(), True),
        T.StructField("relation", T.StringType(), True),
        T.StructField("column_name", T.StringType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("accepted_values", T.ArrayType(T.StringType(), True), True),
        T.StructField("min_value", T.LongType(), True),
        T.StructField("max_value", T.LongType(), True),
        T.StructField("parent_relation", T.StringType(), True),
        T.StructField("parent_column", T.StringType(), True),
    ]
)
