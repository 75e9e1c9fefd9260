"""Session helpers: the shared work folder and a session for local runs."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach; a cluster session without it is refused. Only
    a local-mode session without it (a laptop or a test) gets a fresh local
    folder, set as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="tillroll-work-")
        log.warning("%s is not set; using local folder %s", CHECKPOINT_DIR_CONF, local)
        sc.setCheckpointDir(local)
    else:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach; "
            "intermediate tables cannot live on one machine's disk"
        )
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` and ``Path`` for ``path``, for listing and removing folders."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


class WorkTables:
    """Intermediate tables of one job, written to the shared work folder and removed when it ends.

    Only the folders this object wrote are removed, and only on leaving the
    ``with`` block, once nothing reads them any more.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.paths: list[str] = []

    def write(self, df: DataFrame, purpose: str) -> DataFrame:
        path = new_run_dir(self.spark, purpose)
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def __enter__(self) -> WorkTables:
        return self

    def __exit__(self, *exc_info) -> None:
        for path in self.paths:
            filesystem, folder = hadoop_path(self.spark, path)
            filesystem.delete(folder, True)
        self.paths.clear()


def local_session(cores: int = 4, shuffle_partitions: int = 8, app_name: str = "tillroll") -> SparkSession:
    """A local session for development runs: UTC, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
