"""An exactly-once, versioned table written from ``foreachBatch``.

Version ``v`` (the micro-batch id) is written to a fresh attempt folder and
becomes visible only when its commit marker is written afterwards.  Readers
take the newest committed version.  A replayed batch whose version is already
committed is skipped; an attempt that died before its marker is simply never
read, so nothing written by an earlier attempt has to be removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKER_SCHEMA = "value string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def commits(self) -> dict[int, str]:
        """Committed versions and the folder holding each."""
        try:
            rows = self.spark.read.text(f"{self.root}/_commits").collect()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        out: dict[int, str] = {}
        for r in rows:
            out[int(r["v"])] = r["value"]
        return out

    def _marker(self, version: int) -> str | None:
        """The folder committed for one version, reading only that version's marker."""
        try:
            rows = self.spark.read.schema(MARKER_SCHEMA).text(f"{self.root}/_commits/v={version}").collect()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return rows[0]["value"] if rows else None

    def is_committed(self, version: int) -> bool:
        return self._marker(version) is not None

    def latest_version(self) -> int | None:
        c = self.commits()
        return max(c) if c else None

    def read(self, version: int | None = None) -> DataFrame:
        """A committed version (the newest by default); empty before the first commit."""
        if version is not None:
            path = self._marker(version)
            if path is None:
                raise ValueError(f"version {version} is not committed")
            return self.spark.read.schema(self.schema).parquet(path)
        c = self.commits()
        if not c:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(c[max(c)])

    def read_before(self, version: int) -> DataFrame:
        """The newest committed version older than ``version`` (what a batch builds on).

        Micro-batch ids are consecutive, so the previous id's marker is read
        directly; only when it is missing are all markers listed.
        """
        previous = self._marker(version - 1) if version > 0 else None
        if previous is not None:
            return self.spark.read.schema(self.schema).parquet(previous)
        older = [v for v in self.commits() if v < version]
        if not older:
            return self.spark.createDataFrame([], self.schema)
        return self.read(max(older))

    def write(self, version: int, df: DataFrame) -> str:
        """Write a version's data to a fresh attempt folder (not yet visible)."""
        path = f"{self.root}/data/v={version}/{uuid.uuid4().hex}"
        df.select(*[f.name for f in self.schema.fields]).write.parquet(path)
        return path

    def commit(self, version: int, path: str) -> None:
        marker = self.spark.createDataFrame([(path,)], MARKER_SCHEMA)
        marker.coalesce(1).write.mode("append").text(f"{self.root}/_commits/v={version}")


class AppendLog:
    """An exactly-once append-only table: each committed batch adds one folder of rows."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType) -> None:
        self.table = VersionedTable(spark, root, schema)
        self.spark = spark
        self.schema = schema

    def is_committed(self, version: int) -> bool:
        return self.table.is_committed(version)

    def append(self, version: int, df: DataFrame) -> None:
        self.table.commit(version, self.table.write(version, df))

    def read(self) -> DataFrame:
        paths = list(self.table.commits().values())
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
