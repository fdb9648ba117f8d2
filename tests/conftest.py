"""Shared fixtures: one local Spark session and the folder of sample tables."""

from __future__ import annotations

import os
import re
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="carestar-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("carestar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "spark-warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(sample_root) -> str:
    return os.path.join(sample_root, "sf0.001")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="carestar-case-")


@pytest.fixture()
def shuffled_columns(capsys):
    """A function that names the columns which a DataFrame's plan moves between tasks."""
    def columns(df) -> set[str]:
        capsys.readouterr()
        df.explain("formatted")
        moved = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*?)\]\n", capsys.readouterr().out)
        return {name.split("#")[0].strip() for names in moved for name in names.split(",")}

    return columns
