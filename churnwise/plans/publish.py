"""Publishing relations to layer databases.

Marts are stored as tables.  Every write goes to a fresh folder, and the table is
pointed at it once it is complete, so readers never find a missing or half-written
table and a stopped run leaves the old one in place.  Folders of earlier versions
stay for the queries that still read them.  ``remove_old_versions`` removes those that
this run of the application has written; the store's retention rule ends all others.

The staged and the enriched relation are views of the customer dimension, which
carries all their columns, one row for each of theirs.  The database of a layer
depends on the target: ``prod`` uses the layer name itself, any other target
``<default database>_<layer>``.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.config import DEFAULT_CONFIG, ChurnConfig
from churnwise.operators.cleaning import STAGED_COLUMNS, quarantine_subscribers, stage_subscribers
from churnwise.operators.dimension import customer_dimension
from churnwise.operators.events import churn_events
from churnwise.operators.features import FEATURE_COLUMNS, enrich_subscribers
from churnwise.operators.reports import churn_by_segment, revenue_summary, service_adoption
from churnwise.session import work_path


def default_warehouse(spark: SparkSession) -> str:
    """Folder for layer databases below the shared work folder.

    A persistent (Hive) catalog remembers its tables across applications, so
    one fixed folder serves every run.  The in-memory catalog forgets them when
    the application ends, so each application gets a folder of its own, and a
    later run never trips over table folders it did not create.
    """
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
        return work_path(spark, "warehouse")
    return work_path(spark, "warehouse", spark.sparkContext.applicationId)


@dataclass(frozen=True)
class Relation:
    name: str
    layer: str
    kind: str  # "view" or "table"


RELATIONS = (
    Relation("stg_customers", "staging", "view"),
    Relation("int_customers_enriched", "intermediate", "view"),
    Relation("dim_customers", "marts", "table"),
    Relation("fct_churn_events", "marts", "table"),
    Relation("agg_churn_by_segment", "marts", "table"),
    Relation("agg_service_adoption", "marts", "table"),
    Relation("agg_revenue_summary", "marts", "table"),
)
FEED_DATABASE = "live"  # default database of the marts that follow the change feed; reports on the extract leave them alone
_written: dict[str, list[str]] = {}  # table name -> folders that this run of the application wrote for it, oldest first
RELATION_BY_NAME = {r.name: r for r in RELATIONS}
VIEWS = {
    "stg_customers": (*STAGED_COLUMNS, "updated_at AS _loaded_at"),
    "int_customers_enriched": (*STAGED_COLUMNS, *FEATURE_COLUMNS),
}


def layer_database(layer: str | None, target: str = "dev", default_database: str = "analytics") -> str:
    """The database a layer publishes to under a target."""
    if not layer:
        return default_database
    if target == "prod":
        return layer.strip()
    return f"{default_database}_{layer.strip()}"


def ensure_database(spark: SparkSession, name: str, location_root: str | None = None) -> None:
    """Create a database if it does not exist, optionally under a shared folder."""
    location = f" LOCATION '{location_root.rstrip('/')}/{name}.db'" if location_root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{location}")


def publish_table(df: DataFrame, database: str, table: str, source: str = "") -> DataFrame:
    """Replace a catalog table by ``df``, which may read that table, and return it read back.

    ``source`` names the input that the rows were built from (see ``table_source``).
    It is part of the folder's name, so rows and source change in one step.
    """
    spark = df.sparkSession
    name = f"`{database}`.`{table}`"
    path = f"{spark.catalog.getDatabase(database).locationUri}/{table}/source={source}/{uuid.uuid4().hex}"
    _written.setdefault(name, []).append(path)
    df.write.option("compression", "zstd").parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def _location(spark: SparkSession, name: str) -> str:
    """The folder that a published table reads; empty if there is no such table."""
    if not spark.catalog.tableExists(name):
        return ""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def table_source(spark: SparkSession, name: str) -> str:
    """The source that a published table was built from; empty if there is no such table or it names none."""
    return _location(spark, name).rpartition("/source=")[2].split("/")[0]


def source_id(path: str) -> str:
    """A short text that stands for a path, with which every ``source_version`` of it begins."""
    return hashlib.md5(path.encode()).hexdigest()[:12]


def source_version(spark: SparkSession, path: str) -> str:
    """A short text that changes whenever the files of a path do; their contents aren't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    mixed = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return f"{source_id(path)}.{files.agg(F.sum(mixed)).first()[0]}"


def _on_disk(spark: SparkSession, path: str) -> tuple:
    """The file system of a path and the path as it takes it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def stored_versions(spark: SparkSession, name: str) -> int:
    """How many versions of a published table are on disk, the current one included."""
    files, versions = _on_disk(spark, _location(spark, name).rpartition("/source=")[0] + "/source=*/*")
    return len(files.globStatus(versions))


def remove_old_versions(spark: SparkSession, keep: int = 0) -> None:
    """Remove replaced versions of published tables from disk.

    Only folders that this run of the application wrote go, leftovers of stopped
    writes among them.  A table's current version always stays, and so do its
    ``keep`` newest old ones, for queries that still read them.
    """
    for name, paths in _written.items():
        current = _location(spark, name)
        old = [p for p in paths if not current.endswith(p.split(":", 1)[-1])]
        whole = [p for p in old for files, mark in [_on_disk(spark, f"{p}/_SUCCESS")] if files.exists(mark)]
        spared = whole[len(whole) - keep :] if keep else []
        for path in set(old) - set(spared):
            files, folder = _on_disk(spark, path)
            files.delete(folder, True)
        _written[name] = [p for p in paths if p not in old or p in spared]


class Publisher:
    """Names and stores relations for one target."""

    def __init__(
        self,
        spark: SparkSession,
        target: str = "dev",
        default_database: str = "analytics",
        location_root: str | None = None,
    ) -> None:
        self.spark = spark
        self.target = target
        self.default_database = default_database
        self.location_root = location_root if location_root is not None else default_warehouse(spark)

    def database(self, relation: str) -> str:
        return layer_database(RELATION_BY_NAME[relation].layer, self.target, self.default_database)

    def qualified(self, relation: str) -> str:
        return f"`{self.database(relation)}`.`{relation}`"

    def publish(self, relation: str, df: DataFrame, source: str = "") -> DataFrame:
        """Store one of the marts."""
        return self.publish_extra_table(RELATION_BY_NAME[relation].layer, relation, df, source)

    def publish_extra_table(self, layer: str, name: str, df: DataFrame, source: str = "") -> DataFrame:
        """Store a relation outside the fixed list (e.g. a quarantine table) in a layer."""
        db = layer_database(layer, self.target, self.default_database)
        ensure_database(self.spark, db, self.location_root)
        return publish_table(df, db, name, source)

    def publish_views(self) -> None:
        """Define the staged and the enriched view over the stored dimension."""
        for relation, columns in VIEWS.items():
            ensure_database(self.spark, self.database(relation), self.location_root)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(relation)} AS SELECT {', '.join(columns)} FROM {self.qualified('dim_customers')}")

    def table(self, relation: str) -> DataFrame:
        return self.spark.table(self.qualified(relation))


def publish_reports(publisher: Publisher, dim: DataFrame, as_of: datetime | None = None) -> dict[str, DataFrame]:
    """Rebuild the three reports from a dimension and overwrite their tables."""
    return {
        "agg_churn_by_segment": publisher.publish("agg_churn_by_segment", churn_by_segment(dim, as_of=as_of)),
        "agg_service_adoption": publisher.publish("agg_service_adoption", service_adoption(dim, as_of=as_of)),
        "agg_revenue_summary": publisher.publish("agg_revenue_summary", revenue_summary(dim, as_of=as_of)),
    }


def publish_marts(
    raw: DataFrame,
    target: str = "dev",
    default_database: str = "analytics",
    config: ChurnConfig = DEFAULT_CONFIG,
    as_of: datetime | None = None,
    location_root: str | None = None,
    source: str = "",
) -> dict[str, DataFrame]:
    """Build every relation from the raw subscribers and publish each to its layer.

    The dimension is stored first and every mart reads the stored table back,
    so the staging work runs once.  Each rerun replaces every relation in full.
    Rows that staging cannot type go to a quarantine table in the staging layer.
    """
    pub = Publisher(raw.sparkSession, target, default_database, location_root)
    pub.publish_extra_table("staging", "quarantined_subscribers", quarantine_subscribers(raw))
    dim = pub.publish("dim_customers", customer_dimension(enrich_subscribers(stage_subscribers(raw, as_of), config), as_of), source)
    pub.publish_views()
    out = {name: pub.table(name) for name in VIEWS} | {"dim_customers": dim}
    out["fct_churn_events"] = pub.publish("fct_churn_events", churn_events(dim, as_of))
    out.update(publish_reports(pub, dim, as_of))
    return out


def publication_summary(publisher: Publisher, published: dict[str, DataFrame]) -> DataFrame:
    """One row per relation: name, database, kind and row count of the relation read back."""
    spark = publisher.spark
    rows = []
    for rel in RELATIONS:
        n = publisher.table(rel.name).count()
        rows.append((rel.name, publisher.database(rel.name), rel.kind, n))
    return spark.createDataFrame(rows, "relation string, database_name string, kind string, row_count bigint")
