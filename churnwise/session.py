"""Session helpers: a shared work folder and the settings the jobs expect."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write published tables, models and streaming state below it.  When the
    setting is absent on a local-mode session (tests, a laptop), a fresh
    temporary folder is created and set; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running churnwise jobs")
    root = tempfile.mkdtemp(prefix="churnwise-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return "/".join([checkpoint_root(spark), "churnwise", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared work folder, for one run's output."""
    return work_path(spark, *parts, uuid.uuid4().hex)
