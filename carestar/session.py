"""Session helpers: a tuned builder for local runs and the shared scratch folder.

Jobs that cut lineage or stage intermediate tables write under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
folder of its own (as tests do); a cluster session without it is an error, because a
machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "carestar") -> SparkSession:
    """A session configured the way carestar expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def compile_generated_code(spark: SparkSession) -> None:
    """Let Spark split up generated code that is too long for the JVM to compile.

    HotSpot only interprets methods of more than 8000 bytes, which the checks of a feed's many
    columns exceed. A limit that the session was given stays.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(limit) == "65535":  # Spark's default
        spark.conf.set(limit, "8000")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh local one only on an unset local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="carestar-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def stager(spark: SparkSession, purpose: str):
    """A function that writes a DataFrame under a new shared folder and reads it back.

    Used to cut long lineages and to materialize a scan that is read twice.
    """
    root = scratch_path(spark, purpose)
    counter = iter(range(1 << 30))

    def stage(df, name: str | None = None):
        path = os.path.join(root, name or f"part-{next(counter)}")
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return stage
