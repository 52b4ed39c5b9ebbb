"""A customer dimension of those subscribers alone that keep every declared quality rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.cleaning import quarantine_reason, stage_subscribers
from churnwise.operators.dimension import DIMENSION_COLUMNS, customer_dimension
from churnwise.operators.features import enrich_subscribers
from churnwise.operators.quality import Rule, breaks_rule, load_rules, violations
from churnwise.plans.marts import quality_relations, raw_subscribers
from churnwise.plans.publish import Publisher
from churnwise.session import fresh_path
from churnwise.sources.files import read_quality_rules, table_path

BUILT = ("staged", "enriched", "dimension")


def dimension_with_row_id(rows: DataFrame) -> DataFrame:
    """The dimension rows of raw rows, with the ``row_id`` of each."""
    keep = ("row_id",)
    return customer_dimension(enrich_subscribers(stage_subscribers(rows, keep=keep), keep=keep), keep=keep)


def _named(rule: Rule) -> Column:
    return F.struct(F.lit(rule.rule_id).cast("bigint").alias("rule_id"), F.lit(f"{rule.kind} {rule.column_name}").alias("reason"))


def _repeating(judged: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows whose value of a unique column another row has too; rules on one column share its aggregate."""
    columns = sorted({r.column_name for r in rules})
    values = judged.select("row_id", F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])))
    values = values.where("value IS NOT NULL")
    path = fresh_path(judged.sparkSession, "repeated_values")
    values.groupBy("column", "value").count().where("count > 1").select("column", "value").write.parquet(path)
    repeated = judged.sparkSession.read.parquet(path)  # mostly few, which Spark knows once they are written, so the rows stay in place
    found = values.join(repeated, ["column", "value"], "left_semi")
    broken = F.array_compact(F.array(*[F.when(F.col("column") == r.column_name, _named(r)) for r in rules]))
    return found.select("row_id", F.inline(broken))


def _broken_by(judged: DataFrame, rules: list[Rule], others: dict[str, DataFrame]) -> list[DataFrame]:
    """Rows of one relation with the rules they break: one pass for each row's own values, one aggregate for all unique ones."""
    own = [F.when(breaks_rule(r), _named(r)) for r in rules if r.kind not in ("unique", "relationship")]
    unique = [r for r in rules if r.kind == "unique"]
    found = []
    if own:
        found.append(judged.select("row_id", F.inline(F.array_compact(F.array(*own)))))
    if unique:
        found.append(_repeating(judged, unique))
    for rule in rules:
        if rule.kind == "relationship":
            found.append(violations({**others, rule.relation: judged}, rule).select("row_id", F.inline(F.array(_named(rule)))))
    return found


def broken_rules(rows: DataFrame, dim: DataFrame, others: dict[str, DataFrame], rules: DataFrame) -> DataFrame:
    """(row_id, rule_id, reason) for each rule that a row breaks, judged over all rows.

    The dimension carries the staged and the enriched columns, so it stands for
    those relations too.  ``others`` are the relations that rules may refer to.
    Rows that can't be staged have no rule_id, but the reason.
    """
    unstaged = rows.select("row_id", F.lit(None).cast("bigint").alias("rule_id"), quarantine_reason(rows).alias("reason"))
    declared = load_rules(rules)
    found = [unstaged.where("reason IS NOT NULL"), *_broken_by(rows, [r for r in declared if r.relation == "raw"], others)]
    built = dim.withColumn("_loaded_at", F.col("updated_at"))
    return reduce(DataFrame.unionByName, found + _broken_by(built, [r for r in declared if r.relation in BUILT], others))


def publish_trusted_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw rows set aside, with each rule broken, and the dimension of the rest; return that one.

    A number stands for each distinct raw row, so that finding the rules it breaks moves no whole rows.
    """
    pub, raw = Publisher(spark), raw_subscribers(spark, source_dir)
    path, broken_path = fresh_path(spark, "distinct_subscribers"), fresh_path(spark, "broken_rules")
    # Few rows come twice, so they are shuffled before they are compared: comparing whole input files first would fill the memory of a task.
    raw.repartition(*raw.columns).distinct().withColumn("row_id", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    rules = read_quality_rules(spark, table_path(source_dir, "quality_rules"))
    broken_rules(rows, dimension_with_row_id(rows), quality_relations(spark, source_dir), rules).write.parquet(broken_path)
    broken = spark.read.parquet(broken_path)
    aside = rows.join(broken, "row_id").select(F.struct(*raw.columns).alias("source_row"), "rule_id", "reason")
    pub.publish_extra_table("marts", "untrusted_subscribers", aside)
    kept = rows.join(broken.select("row_id"), "row_id", "left_anti")
    return pub.publish_extra_table("marts", "trusted_customers", dimension_with_row_id(kept).select(*DIMENSION_COLUMNS))
