"""Session and working-folder helpers.

Jobs that write intermediate or final tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``).  The setting is read from
the session; a private folder is created only for local sessions where it is
unset (tests and laptops).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "trackframe"):
    """A local session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("TRACKFRAME_DRIVER_MEMORY", "8g"))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    When neither is set and the master is local, a fresh private folder is made
    and registered; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc._jsc.sc().getCheckpointDir().get()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="trackframe-ckpt-")
    sc.setCheckpointDir(folder)
    return sc._jsc.sc().getCheckpointDir().get()


def resume_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A job's folder for restart state, the same in every session that reads ``data_dir``.

    It lies directly under the configured ``spark.checkpoint.dir``, so a job that
    was stopped goes on in a new session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{configured.rstrip('/')}/trackframe-resume/{job}/{hashlib.md5(data_dir.encode()).hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any file system that Spark reads."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def input_mark(spark: SparkSession, *paths: str) -> str:
    """A digest of the sizes, numbers and times of input files, which differs once they change."""
    seen = []
    for path in paths:
        where = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = where.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(where):
            total = fs.getContentSummary(where)
            seen.append((path, total.getLength(), total.getFileCount(), fs.getFileStatus(where).getModificationTime()))
    return hashlib.md5(repr(seen).encode()).hexdigest()[:16]


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint folder for a job's written tables.

    With ``fresh=True`` a new unique sub-folder is returned, so a run never
    reads a path it is overwriting.
    """
    base = checkpoint_dir(spark).rstrip("/")
    path = "/".join([base, "trackframe", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path
