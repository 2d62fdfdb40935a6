"""Session settings and the shared storage folder used for written tables.

Jobs that land data (review files, article snapshots, streaming state) write
below the folder named by ``spark.checkpoint.dir``; on a cluster that setting
must name shared storage. Only a local-mode session without the setting gets
a private scratch folder, so that a laptop run works out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a job session should carry: adaptive execution with skew-join
#: splitting, UTC session time and binary string order. Two concurrent output
#: writers per task let the writes partitioned by ``status`` (two values) skip
#: the per-task sort by partition value, holding at most two open files.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "presspanel", extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings.

    Without ``shuffle_partitions`` the number comes from the cluster's own configuration.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the shared storage folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a fresh private folder is created and recorded in the session;
    on a cluster an unset value is an error, because executors need storage
    they all see.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        path = tempfile.mkdtemp(prefix="presspanel-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "presspanel", name, uuid.uuid4().hex)
