"""Session construction and the shared work folder.

Jobs that write tables (landing loads, warehouse loads, stream checkpoints)
place them under the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark runs one task per core, so each Python task (model training, small solves) uses one
    # BLAS thread instead of competing for all cores.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
}


def build_session(master: str = "local[*]", app: str = "barlake",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Uses ``spark.checkpoint.dir`` (or a directory already given to the
    SparkContext).  A local session without either gets a fresh private
    folder; a cluster session without one is an error, because a folder on
    one machine is invisible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="barlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder for one run of a job."""
    return f"{checkpoint_root(spark)}/barlake/{name}-{uuid.uuid4().hex[:12]}"


def shared_dir(spark: SparkSession, name: str, root: str) -> str:
    """The folder in which all jobs over the tables in ``root`` keep ``name``, run after run."""
    return f"{checkpoint_root(spark)}/barlake/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"
