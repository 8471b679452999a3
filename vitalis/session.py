"""Session helpers: a sensible local session and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "vitalis", driver_memory: str = "6g"
) -> SparkSession:
    """Session for local runs and tests (UTC, adaptive execution, no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Constraint inference costs seconds on the wide integrated plans; filters are explicit.
        .config("spark.sql.constraintPropagation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Streaming checkpoints, versioned outputs and lineage cuts go here.  On a
    cluster it must be set; only a ``local[...]`` session, where the one machine
    is the whole cluster, gets a folder of its own when none is named.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not path:
        path = sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitalis-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "vitalis", job, uuid.uuid4().hex)


def materialize(df, job: str = "materialized"):
    """Write ``df`` once to a fresh folder of the shared folder and read it back.

    For small inputs used several times in one job (a model's rows feed both
    its fit and its scores): the upstream plan runs once, the lineage is cut,
    and a lost executor re-reads the written copy instead of recomputing.
    """
    path = run_folder(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def file_system(spark: SparkSession, path: str):
    """The path's file system and handle, for any storage that Spark can write to."""
    handle = spark._jvm.org.apache.hadoop.fs.Path(path)
    return handle.getFileSystem(spark._jsc.hadoopConfiguration()), handle


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    fs, marker = file_system(spark, os.path.join(path, "_SUCCESS"))
    return fs.exists(marker)
