"""Declarative data-quality checks.

Each check returns its violations as a DataFrame; an empty result passes.  The
quality report evaluates a table of rules in few passes: all NULL and range
rules of one relation share one aggregate, all uniqueness and accepted-value
rules of one relation share one (rule, value) aggregate, and each relationship
rule is one anti-join.  The rule table is configuration of bounded size, so it
is read to the driver to build the plan; the data never is.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("not_null", "unique", "accepted_values", "accepted_range", "relationship")


def _as_text(c: Column) -> Column:
    return c.cast("string")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL, repeats kept."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value occurring in two or more rows, as text, with its row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(_as_text(F.col(column)).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def _accepted(values: Iterable[str | None]) -> list[str]:
    # A NULL in the list would make NOT IN unknown for every value, so it is dropped.
    return [v for v in values if v is not None]


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str | None]) -> DataFrame:
    """Each non-NULL value whose text is outside the list, with its row count."""
    text = _as_text(F.col(column))
    return (
        df.filter(text.isNotNull() & ~text.isin(*_accepted(values)))
        .groupBy(text.alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def out_of_range(c: Column, min_value: int | None, max_value: int | None) -> Column:
    """True when a non-NULL value lies outside inclusive bounds; a NULL bound is ignored."""
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (c < F.lit(min_value))
    if max_value is not None:
        cond = cond | (c > F.lit(max_value))
    return c.isNotNull() & cond


def check_accepted_range(
    df: DataFrame,
    column: str,
    min_value: int | None,
    max_value: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Rows whose value lies outside inclusive bounds, repeats kept; NULL values pass."""
    rows = df if where is None else df.filter(where)
    return rows.filter(out_of_range(F.col(column), min_value, max_value))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key, repeats kept.

    The parent keys are reduced to distinct values first, so the anti-join's
    build side is as small as the key set; the planner picks broadcast or a
    shuffled join from its measured size.
    """
    keys = parent.select(F.col(parent_column).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    relation: str
    column_name: str
    kind: str
    accepted_values: tuple[str | None, ...] | None = None
    min_value: int | None = None
    max_value: int | None = None
    parent_relation: str | None = None
    parent_column: str | None = None


def load_rules(rules: DataFrame) -> list[Rule]:
    """The declared rules as plain data (a bounded configuration table)."""
    out = []
    for r in rules.collect():
        d = r.asDict()
        av = d.get("accepted_values")
        d["accepted_values"] = tuple(av) if av is not None else None
        out.append(Rule(**d))
    return out


def breaks_rule(rule: Rule) -> Column:
    """Whether a row breaks a rule that concerns no other row; never NULL."""
    column = F.col(rule.column_name)
    if rule.kind == "not_null":
        return column.isNull()
    if rule.kind == "accepted_range":
        return out_of_range(column, rule.min_value, rule.max_value)
    if rule.kind == "accepted_values":
        return F.coalesce(~_as_text(column).isin(*_accepted(rule.accepted_values or ())), F.lit(False))
    raise ValueError(f"rule kind {rule.kind!r} concerns other rows too")


def violations(relations: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """The violating rows (or values) of one rule."""
    df = relations[rule.relation]
    if rule.kind == "not_null":
        return check_not_null(df, rule.column_name)
    if rule.kind == "unique":
        return check_unique(df, rule.column_name)
    if rule.kind == "accepted_values":
        return check_accepted_values(df, rule.column_name, rule.accepted_values or ())
    if rule.kind == "accepted_range":
        return check_accepted_range(df, rule.column_name, rule.min_value, rule.max_value)
    if rule.kind == "relationship":
        return check_relationship(df, rule.column_name, relations[rule.parent_relation], rule.parent_column)
    raise ValueError(f"unknown rule kind {rule.kind!r}")


_FAILURES = T.StructType([T.StructField("rule_id", T.LongType()), T.StructField("failures", T.LongType())])


def _row_level_failures(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """NULL and range rules of one relation, counted in one aggregate."""
    aggs = []
    for r in rules:
        c = F.col(r.column_name)
        cond = c.isNull() if r.kind == "not_null" else out_of_range(c, r.min_value, r.max_value)
        aggs.append(F.count_if(cond).alias(f"r{r.rule_id}"))
    counts = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), F.col(f"r{r.rule_id}").alias("failures")) for r in rules])
    return counts.select(F.inline(pairs))


def _value_level_failures(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Uniqueness and accepted-value rules of one relation, from one (rule, value) aggregate.

    Each row yields one candidate (rule, value) per rule: its value for a
    uniqueness rule, and its value only when outside the list for an
    accepted-values rule.  Partial aggregation collapses repeats before the
    shuffle.  A uniqueness rule fails on values seen twice or more; an
    accepted-values rule on every distinct value that reached the aggregate.
    """
    cands = []
    for r in rules:
        text = _as_text(F.col(r.column_name))
        value = text if r.kind == "unique" else F.when(~text.isin(*_accepted(r.accepted_values or ())), text)
        cands.append(F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"), value.alias("value")))
    unique_ids = [r.rule_id for r in rules if r.kind == "unique"]
    per_value = (
        df.select(F.inline(F.array(*cands)))
        .filter(F.col("value").isNotNull())
        .groupBy("rule_id", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    failing = F.when(F.col("rule_id").isin(*unique_ids), F.col("occurrences") > 1).otherwise(F.lit(True)) if unique_ids else F.lit(True)
    return per_value.groupBy("rule_id").agg(F.count_if(failing).alias("failures"))


def quality_report(relations: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """One row per rule: rule_id, relation, column_name, kind, failures and pass/fail status."""
    declared = load_rules(rules)
    spark = rules.sparkSession
    parts: list[DataFrame] = []
    for rel in sorted({r.relation for r in declared}):
        rel_rules = [r for r in declared if r.relation == rel]
        row_level = [r for r in rel_rules if r.kind in ("not_null", "accepted_range")]
        value_level = [r for r in rel_rules if r.kind in ("unique", "accepted_values")]
        if row_level:
            parts.append(_row_level_failures(relations[rel], row_level))
        if value_level:
            parts.append(_value_level_failures(relations[rel], value_level))
        for r in rel_rules:
            if r.kind == "relationship":
                n = violations(relations, r).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(n.select(F.lit(r.rule_id).cast("bigint").alias("rule_id"), "failures"))
            elif r.kind not in KINDS:
                raise ValueError(f"unknown rule kind {r.kind!r}")
    failures = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], _FAILURES)
    return (
        rules.select("rule_id", "relation", "column_name", "kind")
        .join(failures, "rule_id", "left")
        .select(
            "rule_id",
            "relation",
            "column_name",
            "kind",
            F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
            F.when(F.coalesce(F.col("failures"), F.lit(0)) == 0, "pass").otherwise("fail").alias("status"),
        )
    )
