import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of test tables: sf0.001, sf0.01, sf0.1 or odd (a sibling of them)."""
    path = Path(DATA_ROOT) / name
    if not path.exists():
        path = Path(DATA_ROOT).parent / name
    return str(path)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="churnwise-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("churnwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{work}/warehouse")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="module", autouse=True)
def nothing_stays_cached(spark):
    """Tables that one module caches would otherwise replace the file scans of later ones."""
    yield
    spark.catalog.clearCache()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="churnwise-test-")
