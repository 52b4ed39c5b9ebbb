"""Incremental batch loads of the change feed into a landing table.

The landing table is a folder of runs: ``runs/run=<n>/<attempt>/`` holds the
changes an attempt of run n landed and ``marks/run=<n>/`` the run's high-water
mark (its cutoff) together with the attempt that committed.  A run's data
counts only once its mark exists, and the mark is written only after the data,
so a run stopped midway leaves an attempt no reader sees; running it again
writes a new attempt and leaves the stopped one alone.  Each run reads only deliveries
received after the last committed cutoff, keeps each change's first delivery
and appends only change ids not landed before, so reruns add nothing twice.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.time import micros_of
from churnwise.operators.changes import deduplicate_changes
from churnwise.schema import CHANGE_COLUMNS, CHANGE_SCHEMA

MARK_SCHEMA = "run int, cutoff_micros bigint, path string"


class LandingTable:
    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _marks(self) -> list[tuple[int, int, str]]:
        try:
            df = self.spark.read.schema(MARK_SCHEMA).json(f"{self.root}/marks")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return sorted((r["run"], r["cutoff_micros"], r["path"]) for r in df.collect())

    def committed_runs(self) -> list[int]:
        return [m[0] for m in self._marks()]

    def high_water_mark(self) -> int | None:
        marks = self._marks()
        return marks[-1][1] if marks else None

    def read(self) -> DataFrame:
        """The landed changes of committed runs."""
        paths = [m[2] for m in self._marks()]
        if not paths:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(*paths).select(*CHANGE_COLUMNS)

    def load(self, feed: DataFrame, cutoff: datetime) -> int:
        """Land deliveries received after the last committed cutoff and at most ``cutoff``.

        Returns the run number.  The high-water mark is persisted only after
        the run's data is fully written.
        """
        marks = self._marks()
        run = marks[-1][0] + 1 if marks else 1
        last = marks[-1][1] if marks else None
        upper = micros_of(cutoff)
        received = F.col("received_at")
        window = received <= F.timestamp_micros(F.lit(upper))
        if last is not None:
            window = window & (received > F.timestamp_micros(F.lit(last)))
        batch = deduplicate_changes(feed.filter(window))
        landed = self.read().select("change_id")
        new = batch.join(landed, "change_id", "left_anti").select(*CHANGE_COLUMNS)
        path = f"{self.root}/runs/run={run}/{uuid.uuid4().hex}"
        new.write.parquet(path)
        mark = self.spark.createDataFrame([(run, upper, path)], MARK_SCHEMA)
        # A run that stopped while it wrote its mark may have left this folder behind, without a mark in it.
        mark.coalesce(1).write.mode("append").json(f"{self.root}/marks/run={run}")
        return run
