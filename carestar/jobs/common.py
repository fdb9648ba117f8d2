"""Shared plumbing of the jobs: a loaded warehouse per session and data folder.

Reports run over the warehouse as a full load leaves it. Loading once and reading the
stored tables is what a data team does; within one session the loaded warehouse of a
data folder is reused as long as its files stay the same, and it lives under the shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import SparkSession

from carestar.plans.loads import FEED_ORDER, load_feeds, new_warehouse
from carestar.plans.warehouse import Warehouse
from carestar.session import scratch_path
from carestar.sources.feeds import FEED_TABLES, PRIOR_ORGANIZATIONS, PRIOR_PROFILES, table_path

# Load time given to the full loads that reports read (one value for every load).
REPORT_LOAD_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)

_LOADED: dict[tuple, Warehouse] = {}
_LOCK = threading.Lock()


def _session_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def _files(spark: SparkSession, data_dir: str, feeds) -> tuple:
    """Name, size and time of change of every input file, to notice new data."""
    found = []
    for table in (*[FEED_TABLES[f] for f in feeds], PRIOR_PROFILES, PRIOR_ORGANIZATIONS):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            found += [(table, f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files.listStatus(path)]
    return tuple(found)


def loaded_warehouse(spark: SparkSession, data_dir: str, feeds=FEED_ORDER) -> Warehouse:
    """The warehouse after loading ``feeds`` in order from the data folder (built once)."""
    key = (_session_key(spark), data_dir, tuple(feeds), _files(spark, data_dir, feeds))
    with _LOCK:
        wh = _LOADED.get(key)
        if wh is None:
            wh = new_warehouse(spark, data_dir, scratch_path(spark, "warehouse"))
            load_feeds(wh, data_dir, feeds, load_time=REPORT_LOAD_TIME)
            _LOADED[key] = wh
        return wh


def fresh_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """An empty warehouse seeded with the stored dimensions, in a new scratch folder."""
    return new_warehouse(spark, data_dir, scratch_path(spark, "warehouse"))
