"""Jobs over the raw subscriber extract: staging, dimension, fact, reports and checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.operators import quality
from churnwise.operators.cleaning import quarantine_subscribers, stage_subscribers
from churnwise.operators.dimension import churn_risk_label, customer_dimension
from churnwise.operators.events import churn_events
from churnwise.operators.features import churn_risk_score, enrich_subscribers
from churnwise.operators.reports import (
    churn_by_segment,
    rank_segments,
    rank_services,
    revenue_summary,
    segment_churn,
    service_adoption,
    service_flags_long,
)
from churnwise.plans.publish import (
    RELATIONS,
    Publisher,
    publication_summary,
    publish_marts,
    publish_reports,
    remove_old_versions,
    source_id,
    source_version,
    stored_versions,
    table_source,
)
from churnwise.session import fresh_path
from churnwise.sources.files import in_parts, read_quality_rules, read_subscribers, read_subscribers_jdbc, table_path


def raw_subscribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw subscriber extract of a folder with its declared schema."""
    return read_subscribers(spark, table_path(source_dir, "subscribers"))


def dimension_from(raw: DataFrame, config: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw subscriber records to customer dimension rows (quarantined rows left out)."""
    return customer_dimension(enrich_subscribers(stage_subscribers(raw), config))


def built_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension as a lazy plan over the raw extract (nothing stored)."""
    return dimension_from(raw_subscribers(spark, source_dir))


def rebuilt_dimension(spark: SparkSession, source_dir: str, target: str = "dev") -> DataFrame:
    """Build the dimension, replace its table and return the table read back."""
    pub = Publisher(spark, target)
    dim = pub.publish("dim_customers", built_dimension(spark, source_dir), source_version(spark, table_path(source_dir, "subscribers")))
    pub.publish_views()
    return dim


def stored_dimension(spark: SparkSession, source_dir: str, target: str = "dev") -> DataFrame:
    """The published dimension; built first unless it stems from the extract as it is now."""
    pub = Publisher(spark, target)
    if table_source(spark, pub.qualified("dim_customers")) != source_version(spark, table_path(source_dir, "subscribers")):
        return rebuilt_dimension(spark, source_dir, target)
    pub.publish_views()
    return pub.table("dim_customers")


# ------------------------------------------------------------------ jobs


def import_subscribers_from_database(
    spark: SparkSession, url: str, table: str, conditions: Sequence[str] = (), properties: dict[str, str] | None = None
) -> DataFrame:
    """Replace the raw layer's subscriber table by a database's, read over JDBC in parts; return it read back.

    Each condition, such as ``customerID < '5000'``, makes a part that one task
    reads, and the rows that meet none make another.
    """
    return Publisher(spark).publish_extra_table("raw", "subscribers", read_subscribers_jdbc(spark, url, table, properties, conditions))


def import_subscribers_job(spark: SparkSession, source_dir: str, conditions: Sequence[str] = ()) -> DataFrame:
    """Replace the raw layer's subscriber table by the source's files, loaded in parts; return it read back."""
    return Publisher(spark).publish_extra_table("raw", "subscribers", in_parts(raw_subscribers(spark, source_dir), conditions))


def stage_subscribers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staged view and the quarantine table; return the staged rows."""
    quarantined_subscribers_job(spark, source_dir)
    stored_dimension(spark, source_dir)
    return Publisher(spark).table("stg_customers")


def quarantined_subscribers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table of raw rows staging cannot type; return it read back."""
    raw = raw_subscribers(spark, source_dir)
    return Publisher(spark).publish_extra_table("staging", "quarantined_subscribers", quarantine_subscribers(raw))


def enrich_subscribers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the enriched view; return its rows."""
    stored_dimension(spark, source_dir)
    return Publisher(spark).table("int_customers_enriched")


def build_customer_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the customer dimension table; return it read back."""
    return rebuilt_dimension(spark, source_dir)


def build_churn_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the churn fact table, built from the stored dimension; return it read back."""
    return Publisher(spark).publish("fct_churn_events", churn_events(stored_dimension(spark, source_dir)))


def churn_by_segment_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the stacked segment report (six dimensions) and return it in report order."""
    dim = stored_dimension(spark, source_dir)
    table = Publisher(spark).publish("agg_churn_by_segment", churn_by_segment(dim))
    return rank_segments(table)


def service_adoption_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the service adoption report and return it ordered by churn difference."""
    dim = stored_dimension(spark, source_dir)
    table = Publisher(spark).publish("agg_service_adoption", service_adoption(dim))
    return rank_services(table)


def revenue_summary_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite the one-row revenue KPI table and return it read back."""
    dim = stored_dimension(spark, source_dir)
    return Publisher(spark).publish("agg_revenue_summary", revenue_summary(dim))


def remove_old_table_versions_job(spark: SparkSession, source_dir: str, keep: int = 0) -> DataFrame:
    """Remove replaced versions of all published tables from disk; rows and versions left of each mart."""
    pub = Publisher(spark)
    marts = [r.name for r in RELATIONS if r.kind == "table"]
    if not all(spark.catalog.tableExists(pub.qualified(name)) for name in marts):
        publish_marts_job(spark, source_dir)
    remove_old_versions(spark, keep)
    rows = [(name, pub.table(name).count(), stored_versions(spark, pub.qualified(name))) for name in marts]
    return spark.createDataFrame(rows, "relation string, row_count bigint, stored_versions bigint")


def publish_marts_job(spark: SparkSession, source_dir: str, target: str = "dev", default_database: str = "analytics") -> DataFrame:
    """Build and publish every relation; one summary row per relation read back."""
    version = source_version(spark, table_path(source_dir, "subscribers"))
    published = publish_marts(raw_subscribers(spark, source_dir), target, default_database, source=version)
    return publication_summary(Publisher(spark, target, default_database), published)


def refresh_reports_from_dimension(spark: SparkSession, dimension_table: str, target: str = "dev", default_database: str = "analytics") -> DataFrame:
    """Rebuild the three reports from a published dimension table alone; return the revenue row."""
    pub = Publisher(spark, target, default_database)
    reports = publish_reports(pub, spark.table(dimension_table))
    return reports["agg_revenue_summary"]


def refresh_reports_from_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the three reports from the stored dimension alone, as old as it may be; one is built only if there is none."""
    if not table_source(spark, Publisher(spark).qualified("dim_customers")).startswith(source_id(table_path(source_dir, "subscribers"))):
        rebuilt_dimension(spark, source_dir)
    return refresh_reports_from_dimension(spark, Publisher(spark).qualified("dim_customers"))


def segment_churn_job(spark: SparkSession, source_dir: str, dimension: str = "contract_type") -> DataFrame:
    """Churn rate per value of one segment dimension (default contract type)."""
    return segment_churn(built_dimension(spark, source_dir), dimension)


def quality_relations(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The raw and built relations the quality rules name, as lazy plans; a check publishes nothing."""
    raw = raw_subscribers(spark, source_dir)
    staged = stage_subscribers(raw)
    enriched = enrich_subscribers(staged)
    dim = customer_dimension(enriched)
    return {
        "raw": raw,
        "staged": staged,
        "enriched": enriched,
        "dimension": dim,
        "fact": churn_events(dim),
        "segments": churn_by_segment(dim),
        "services": service_adoption(dim),
    }


def relations_of(raw: DataFrame, dim: DataFrame) -> dict[str, DataFrame]:
    """The relations that quality rules name, all but the raw one taken from the dimension."""
    staged = dim.withColumn("_loaded_at", F.col("updated_at"))
    built = {"staged": staged, "enriched": staged, "dimension": dim, "fact": churn_events(dim)}
    return {"raw": raw, **built, "segments": churn_by_segment(dim), "services": service_adoption(dim)}


def quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate every declared quality rule on the raw and built relations.

    The dimension, which has the staged and the enriched columns too, is built and
    written once; the other relations are read from it.
    """
    rules = read_quality_rules(spark, table_path(source_dir, "quality_rules"))
    path = fresh_path(spark, "checked_dimension")
    built_dimension(spark, source_dir).write.parquet(path)
    return quality.quality_report(relations_of(raw_subscribers(spark, source_dir), spark.read.parquet(path)), rules)


def built_relation(spark: SparkSession, source_dir: str, relation: str) -> DataFrame:
    """One relation by the name that the quality rules use, as a lazy plan over the raw extract."""
    return quality_relations(spark, source_dir)[relation]


def check_not_null_job(spark: SparkSession, source_dir: str, relation: str = "staged", column: str = "payment_method", key: str = "customer_id") -> DataFrame:
    """Keys of the rows whose column is NULL."""
    return quality.check_not_null(built_relation(spark, source_dir, relation), column).select(key)


def check_unique_job(spark: SparkSession, source_dir: str, relation: str = "staged", column: str = "customer_id") -> DataFrame:
    """Values of a column that occur more than once, with their counts."""
    return quality.check_unique(built_relation(spark, source_dir, relation), column)


def check_accepted_values_job(
    spark: SparkSession, source_dir: str, relation: str = "staged", column: str = "gender", accepted: Sequence[str] = ("male", "female")
) -> DataFrame:
    """Values of a column outside the accepted ones, with their counts."""
    return quality.check_accepted_values(built_relation(spark, source_dir, relation), column, list(accepted))


def check_accepted_range_job(
    spark: SparkSession,
    source_dir: str,
    relation: str = "staged",
    column: str = "tenure_months",
    low: int | None = 0,
    high: int | None = 120,
    key: str = "customer_id",
) -> DataFrame:
    """Keys and values of the rows whose column lies outside inclusive bounds."""
    bad = quality.check_accepted_range(built_relation(spark, source_dir, relation), column, low, high)
    return bad.select(key, F.col(column).cast("string").alias("value"))


def check_relationship_job(
    spark: SparkSession,
    source_dir: str,
    relation: str = "fact",
    column: str = "customer_id",
    parent_relation: str = "dimension",
    parent_column: str = "customer_id",
) -> DataFrame:
    """Values of a column that no row of the parent relation has."""
    relations = quality_relations(spark, source_dir)
    found = quality.check_relationship(relations[relation], column, relations[parent_relation], parent_column)
    return found.select(F.col(column).alias("value"))


def service_flags_long_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine rows per dimension customer, one per service, with a 1/0 flag."""
    return service_flags_long(built_dimension(spark, source_dir))


def churn_risk_scores(staged: DataFrame, config: ChurnConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score and label every staged row under the given thresholds."""
    score = churn_risk_score(config)
    return staged.select("customer_id", score.alias("churn_risk_score"), churn_risk_label(score).alias("churn_risk_label"))


def churn_risk_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule-based churn risk score and label of every staged row, default thresholds."""
    return churn_risk_scores(stage_subscribers(raw_subscribers(spark, source_dir)))
