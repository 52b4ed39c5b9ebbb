"""Scans of the inputs with their declared schemas.

Declaring the schema (instead of inferring it) keeps types stable across files
and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from churnwise.schema import CHANGE_SCHEMA, QUALITY_RULE_SCHEMA, SUBSCRIBER_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` in a folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_subscribers(spark: SparkSession, path: str) -> DataFrame:
    """The raw subscriber extract (21 source columns) from Parquet."""
    return spark.read.schema(SUBSCRIBER_SCHEMA).parquet(path)


def read_subscribers_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw subscriber extract from CSV with a header row.

    Every column keeps its declared type; ``TotalCharges`` stays text, so a
    single-space total is kept and staged as NULL like in the Parquet extract.
    """
    return (
        spark.read.schema(SUBSCRIBER_SCHEMA)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def part_filters(conditions: Sequence[str]) -> list[str]:
    """SQL filters that cut a table into one part per condition and one for the rest.

    Every row meets exactly one of them, also where conditions overlap or are
    neither true nor false.
    """
    if not conditions:
        return ["1 = 1"]
    part = "CASE " + " ".join(f"WHEN ({c}) THEN {i}" for i, c in enumerate(conditions, 1)) + " ELSE 0 END"
    return [f"{part} = 0", *(f"({c}) AND {part} = {i}" for i, c in enumerate(conditions, 1))]


def read_subscribers_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None, conditions: Sequence[str] = ()) -> DataFrame:
    """The raw subscriber table from a database over JDBC, one task for each condition and one for the rest.

    Conditions such as ``customerID < '5000'`` let many tasks read a table whose key is text.
    """
    df = spark.read.jdbc(url, table, predicates=part_filters(conditions), properties=properties or {})
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SUBSCRIBER_SCHEMA.fields])


def in_parts(rows: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """The same rows, read part by part (see ``part_filters``)."""
    return reduce(DataFrame.unionByName, [rows.where(part) for part in part_filters(conditions)])


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The subscriber change feed (every delivery, as received)."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(path)


def read_quality_rules(spark: SparkSession, path: str) -> DataFrame:
    """The declared data-quality rules."""
    return spark.read.schema(QUALITY_RULE_SCHEMA).parquet(path)


def read_mart(spark: SparkSession, qualified_name: str) -> DataFrame:
    """A published table of the catalog, e.g. ``analytics_marts.dim_customers``."""
    return spark.table(qualified_name)
