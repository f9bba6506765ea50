"""Session helpers: building a session for local runs and finding shared work folders.

Jobs that cut lineage or keep state (checkpoints, keyed tables, stream progress)
write under the folder the cluster names in ``spark.checkpoint.dir``. Only when
that setting is missing, as in a local test run, do we create one of our own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "feedbackforge") -> SparkSession:
    """A session tuned for these jobs: AQE with skew handling, UTC, Arrow batches, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a local one only when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="feedbackforge-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one run of a job."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    # The checkpoint folder of a context already has a unique name; our paths sit
    # beside its RDD folders, one per job run.
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def save_once(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as compressed columns, for jobs that read them several times or in part."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


COMMIT_MARKER = "_committed"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def mark_committed(spark: SparkSession, path: str) -> None:
    """Drop a marker in a folder once everything in it is written (readers skip '_' files)."""
    fs, jpath = _fs_path(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}")
    fs.create(jpath, True).close()


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{COMMIT_MARKER}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if the path exists on its filesystem (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Operators that run Python on executors (Arrow batches, grouped pandas) pickle
    functions of this package by reference, so the workers need the package.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if getattr(sc, "_feedbackforge_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="feedbackforge-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "feedbackforge"), "zip", root_dir=os.path.dirname(package_dir), base_dir="feedbackforge"
    )
    sc.addPyFile(archive)
    sc._feedbackforge_shipped = True
