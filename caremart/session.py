"""Session helpers: a tuned SparkSession and shared scratch folders.

Jobs that write intermediate tables (warehouse staging, stream sinks,
reports) place them under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by every executor, so a
lost executor never takes committed output with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for every job in this package.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "caremart",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package's settings.

    The master and the number of shuffle partitions are left to spark-submit
    unless given; size partitions to stay around 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that value
    is always used. Only a session without one (a local test run) gets a
    fresh local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None:
        configured = configured or sc.getConf().get("spark.checkpoint.dir")
        if configured:
            if sc.getCheckpointDir() is None:
                sc.setCheckpointDir(configured)
            return configured.rstrip("/")
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
    elif configured:
        return configured.rstrip("/")
    if sc is not None and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="caremart-checkpoint-")
    if sc is not None:
        sc.setCheckpointDir(local)
    return local


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/caremart-{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` and return a DataFrame reading it.

    Used to cut lineage (never read a table while overwriting it) and to let
    several consumers share one computation. Unlike an eager checkpoint, the
    plan is computed once, and the files are on the shared file system, so
    losing an executor loses nothing.
    """
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path: local, HDFS or an object store."""
    context = spark.sparkContext
    return context._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(context._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, path: str) -> dict[str, int]:
    """All data files under a path, or the path itself if it is a file, with their sizes in bytes."""
    found, sizes = file_system(spark, path).listFiles(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path), True), {}
    while found.hasNext():
        file = found.next()
        if not file.getPath().getName().startswith(("_", ".")):
            sizes[file.getPath().toString()] = file.getLen()
    return sizes


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system that Spark reads, sorted; none if it does not exist."""
    folder, files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path), file_system(spark, path)
    return sorted(one.getPath().getName() for one in files.listStatus(folder)) if files.exists(folder) else []


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created itself.

    Uses the Hadoop file system of the path (local, HDFS, object stores).
    Where no JVM gateway is available the folder is left for the
    checkpoint folder's own retention.
    """
    try:
        sc = spark.sparkContext
        jvm = sc._jvm
    except Exception:
        return
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hadoop_path, True)
