"""Session helpers: a local session for development and the shared work folder.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by all
executors, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "ledgerlens") -> SparkSession:
    """A local-mode session with the settings the jobs expect.

    Adaptive execution stays on so shuffle partitions coalesce and skewed
    partitions split at run time.  A checkpoint folder is only set when the
    configuration names none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is named.

    On a cluster the folder must come from the configuration: a machine-local
    folder would vanish with its executor.  Only a local-mode session gets a
    fresh temporary folder when nothing is configured.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; name a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run.

    Every run gets its own folder, so a run never has to delete what an
    earlier one wrote.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base}/ledgerlens-runs/{job}-{uuid.uuid4().hex[:12]}"


def _on_file_system(spark: SparkSession, path: str):
    """``path`` and its file system, resolved as Spark's own readers and writers do."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    folder, fs = _on_file_system(spark, path)
    if not fs.exists(folder):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(folder))


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty file at ``path``."""
    file, fs = _on_file_system(spark, path)
    fs.create(file, True).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    file, fs = _on_file_system(spark, path)
    return bool(fs.exists(file))
