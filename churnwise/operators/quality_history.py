"""The quality report at every month end, from running counts per rule and value.

No month is rebuilt.  A customer's state at a month end holds until its next
change, so each rule sees a state's value appear in one month and go in a later
one.  Running counts of every (rule, value) tell at which months the value fails;
only these turns are added up per rule.  Work grows with the changes of the feed,
not with customers times months.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import SEGMENT_DIMENSIONS
from churnwise.operators.events import churn_events
from churnwise.operators.history import dimension_of_states
from churnwise.operators.quality import Rule, load_rules, out_of_range
from churnwise.operators.reports import segment_rates, service_flags_long, service_rates
from churnwise.operators.snapshots import month_end_totals

SPAN = ("month", "next_month")
HISTORY_SCHEMA = "month date, rule_id bigint, relation string, column_name string, kind string, failures bigint, status string"


def _at_month_ends(rows: DataFrame, groups: list[str], counts: dict[str, Column], last_month: date) -> DataFrame:
    """Counts and sums of each group at every month end with customers, as rows that hold for one month."""
    totals = month_end_totals(rows.select(*SPAN, *groups, *[c.alias(n) for n, c in counts.items()]), groups, list(counts), last_month)
    following = F.when(F.col("month") < F.lit(last_month), F.add_months("month", 1))
    return totals.where("total_customers > 0").withColumn("next_month", following)


def _segments_over_time(dim: DataFrame, last_month: date) -> DataFrame:
    """The segment report of every month end."""
    pairs = [F.struct(F.lit(d).alias("segment_dimension"), F.col(d).cast("string").alias("raw_value")) for d in SEGMENT_DIMENSIONS]
    counts = {"total_customers": F.lit(1), "churned_customers": F.col("has_churned").cast("int")}
    for name, column in (("charge", "monthly_charges"), ("tenure", "tenure_months"), ("services", "total_services_subscribed")):
        counts |= {f"{name}_sum": F.col(column), f"{name}_n": F.col(column).isNotNull().cast("int")}
    totals = _at_month_ends(dim.select("*", F.inline(F.array(*pairs))), ["segment_dimension", "raw_value"], counts, last_month)
    return segment_rates(totals.withColumn("churned_customers", F.nullif("churned_customers", F.lit(0))), keep=SPAN)


def _services_over_time(dim: DataFrame, last_month: date) -> DataFrame:
    """The service report of every month end."""
    counts = {"total_customers": F.lit(1)}
    for side, flag in (("with", 1), ("without", 0)):
        on = F.coalesce(F.col("has_service") == flag, F.lit(False))
        charge = F.when(on, F.col("monthly_charges"))
        counts |= {f"customers_{side}_service": on.cast("int"), f"churned_{side}": (on & F.col("has_churned")).cast("int")}
        counts |= {f"charge_{side}_sum": charge, f"charge_{side}_n": charge.isNotNull().cast("int")}
    return service_rates(_at_month_ends(service_flags_long(dim, keep=SPAN), ["service_name"], counts, last_month), keep=SPAN)


def relations_over_time(states: DataFrame, last_month: date) -> dict[str, DataFrame]:
    """The relations that quality rules name; each row holds from ``month`` until before ``next_month``.

    ``states`` are the customers' monthly states.  The two reports have rows for
    every month end.
    """
    dim = dimension_of_states(states)
    judged = dim.withColumn("_loaded_at", F.col("updated_at"))
    return {
        "raw": states.where("op != 'delete'"),
        "staged": judged,
        "enriched": judged,
        "dimension": dim,
        "fact": churn_events(dim, keep=SPAN),
        "segments": _segments_over_time(dim, last_month),
        "services": _services_over_time(dim, last_month),
    }


def _seen(rule: Rule) -> Column:
    """What a row adds to a rule's counts: its value, where the rule counts values, and whether it counts."""
    column = F.col(rule.column_name)
    text = column.cast("string")
    if rule.kind == "not_null":
        value, counts = F.lit(None), column.isNull()
    elif rule.kind == "accepted_range":
        value, counts = F.lit(None), out_of_range(column, rule.min_value, rule.max_value)
    elif rule.kind == "accepted_values":
        value, counts = text, ~text.isin(*[v for v in rule.accepted_values or () if v is not None])
    elif rule.kind in ("unique", "relationship"):
        value, counts = text, text.isNotNull()
    else:
        raise ValueError(f"unknown rule kind {rule.kind!r}")
    seen = F.struct(F.lit(rule.rule_id).cast("bigint").alias("rule_id"), value.cast("string").alias("value"), F.lit(False).alias("is_parent"))
    return F.when(counts, seen)


def _parent_key(rule: Rule) -> Column:
    key = F.col(rule.parent_column).cast("string")
    return F.when(key.isNotNull(), F.struct(F.lit(rule.rule_id).cast("bigint").alias("rule_id"), key.alias("value"), F.lit(True).alias("is_parent")))


def _turns(relation: DataFrame, seen: list[Column]) -> DataFrame:
    """Rows (month, rule_id, value, rows, parents): by how much the counts of a value change in a month."""
    each = relation.select(*SPAN, F.explode(F.array_compact(F.array(*seen))).alias("s")).select(*SPAN, "s.*")
    edges = F.array(F.struct(F.col("month"), F.lit(1).alias("n")), F.struct(F.col("next_month").alias("month"), F.lit(-1).alias("n")))
    moves = each.select("rule_id", "value", "is_parent", F.inline(edges)).where("month IS NOT NULL")
    return moves.select("month", "rule_id", "value", F.when(~F.col("is_parent"), F.col("n")).alias("rows"), F.when(F.col("is_parent"), F.col("n")).alias("parents"))


def quality_history(relations: Mapping[str, DataFrame], rules: DataFrame, span: tuple[date, date] | None) -> DataFrame:
    """One row per month of ``span`` and rule: failures and status as ``quality_report`` gives for that month's end."""
    declared = load_rules(rules)
    if span is None or not declared:
        return rules.sparkSession.createDataFrame([], HISTORY_SCHEMA)
    seen: dict[str, list[Column]] = {}
    for rule in declared:
        seen.setdefault(rule.relation, []).append(_seen(rule))
        if rule.kind == "relationship":
            seen.setdefault(rule.parent_relation, []).append(_parent_key(rule))
    turns = reduce(DataFrame.unionByName, [_turns(relations[name], columns) for name, columns in seen.items()])
    turns = turns.groupBy("rule_id", "value", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "parents")])

    by_value = Window.partitionBy("rule_id", "value").orderBy("month")
    so_far = by_value.rowsBetween(Window.unboundedPreceding, 0)
    counts = turns.select("rule_id", "value", "month", F.sum("rows").over(so_far).alias("rows"), F.sum("parents").over(so_far).alias("parents"))

    def ids(kind: str) -> Column:
        return F.col("rule_id").isin([r.rule_id for r in declared if r.kind == kind])

    failing = (
        F.when(ids("unique"), (F.col("rows") > 1).cast("bigint"))
        .when(ids("accepted_values"), (F.col("rows") > 0).cast("bigint"))
        .when(ids("relationship") & (F.col("parents") > 0), 0)
        .otherwise(F.col("rows"))
    )
    changes = counts.withColumn("failing", failing).select(
        "rule_id", "month", (F.col("failing") - F.lag("failing", 1, 0).over(by_value)).alias("change")
    )
    changes = changes.groupBy("rule_id", "month").agg(F.sum("change").alias("change"))

    months = F.sequence(F.lit(span[0]), F.lit(span[1]), F.expr("INTERVAL 1 MONTH"))
    every = rules.select("rule_id", "relation", "column_name", "kind", F.explode(months).alias("month"))
    failures = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("rule_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    out = every.join(changes, ["month", "rule_id"], "left").withColumn("failures", failures.cast("bigint"))
    status = F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")
    return out.select("month", "rule_id", "relation", "column_name", "kind", "failures", status)
