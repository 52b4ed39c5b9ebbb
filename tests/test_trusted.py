"""Customers that keep every quality rule."""

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from churnwise.operators.quality import quality_report
from churnwise.plans.marts import quality_relations, raw_subscribers
from churnwise.plans.trusted import broken_rules, dimension_with_row_id, publish_trusted_customers_job
from churnwise.schema import QUALITY_RULE_SCHEMA, SUBSCRIBER_SCHEMA
from churnwise.sources.files import read_quality_rules, table_path
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_trusted_rows_break_no_rule_and_none_is_lost(spark, tables):
    folder = data_dir(tables)
    trusted = publish_trusted_customers_job(spark, folder)
    aside = spark.table("analytics_marts.untrusted_subscribers").select("source_row").distinct()
    assert trusted.count() > 0 and trusted.count() + aside.count() == raw_subscribers(spark, folder).distinct().count()
    rules = read_quality_rules(spark, table_path(folder, "quality_rules")).where("relation IN ('staged', 'enriched', 'dimension') AND kind != 'relationship'")
    relations = quality_relations(spark, folder) | dict.fromkeys(("staged", "enriched", "dimension"), trusted.selectExpr("*", "updated_at AS _loaded_at"))
    assert quality_report(relations, rules).where("failures > 0").isEmpty()


def test_broken_rules_are_found_by_row_number_alone(spark, scratch):
    """Subscribers made up for the test: two share an id, one has no contract, one has a total that is no number."""
    given = [("a", "One year", "5"), ("a", "Two year", "6"), ("b", None, "7"), ("c", "One year", "x"), ("d", "One year", "8")]
    rows = [(*(dict(customerID=c, Contract=k, TotalCharges=t).get(f.name) for f in SUBSCRIBER_SCHEMA), i) for i, (c, k, t) in enumerate(given)]
    spark.createDataFrame(rows, StructType([*SUBSCRIBER_SCHEMA, StructField("row_id", LongType())])).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    declared = [(1, "raw", "customerID", "unique"), (2, "staged", "customer_id", "unique"), (3, "dimension", "customer_id", "unique"), (4, "staged", "contract_type", "not_null")]
    rules = spark.createDataFrame([(*r, None, None, None, None, None) for r in declared], QUALITY_RULE_SCHEMA)
    broken = broken_rules(rows, dimension_with_row_id(rows), {}, rules)
    want = {(i, rule, "unique customerID" if rule == 1 else "unique customer_id") for i in (0, 1) for rule in (1, 2, 3)}
    assert {tuple(r) for r in broken.collect()} == want | {(2, 4, "not_null contract_type"), (3, None, "malformed_total_charges")}
    assert broken.count() == 8
