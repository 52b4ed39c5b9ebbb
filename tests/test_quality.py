"""The fused quality report agrees with each check run on its own."""

import pytest

from churnwise.operators import quality
from churnwise.plans.marts import quality_relations
from churnwise.sources.files import read_quality_rules, table_path
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_report_matches_single_checks(spark, tables):
    folder = data_dir(tables)
    relations = quality_relations(spark, folder)
    rules = read_quality_rules(spark, table_path(folder, "quality_rules"))
    report = {r["rule_id"]: r for r in quality.quality_report(relations, rules).collect()}
    declared = quality.load_rules(rules)
    assert set(report) == {r.rule_id for r in declared}
    for rule in declared:
        expected = quality.violations(relations, rule).count()
        row = report[rule.rule_id]
        assert row["failures"] == expected, rule
        assert row["status"] == ("pass" if expected == 0 else "fail")
        assert (row["relation"], row["column_name"], row["kind"]) == (rule.relation, rule.column_name, rule.kind)


def test_null_in_accepted_list_does_not_pass_everything(spark):
    df = spark.createDataFrame([("dsl",), ("cable",), (None,)], "t string")
    bad = quality.check_accepted_values(df, "t", ["dsl", "fiber optic", None]).collect()
    assert [r["value"] for r in bad] == ["cable"]


def test_integer_values_compare_as_text(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "n int")
    bad = quality.check_accepted_values(df, "n", ["0", "1"]).collect()
    assert [(r["value"], r["occurrences"]) for r in bad] == [("2", 1)]


def test_range_without_upper_bound(spark):
    df = spark.createDataFrame([(-1,), (0,), (10**9,), (None,)], "n long")
    assert sorted(r["n"] for r in quality.check_accepted_range(df, "n", 0).collect()) == [-1]
