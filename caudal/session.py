"""Spark session settings the jobs rely on.

Jobs take the caller's session and never change its global settings.  This
helper builds a session for local runs and tests; on a cluster, pass the
same settings through ``spark-submit --conf``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A local session with adaptive execution and the UI off."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("caudal")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions or cores)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure that ``checkpoint()`` has a folder that every executor reaches.

    The folder is the one ``spark.checkpoint.dir`` names.  A session that runs
    in one process may do without: it gets a temporary folder.  On a cluster a
    missing setting is an error, since executors share no local disk.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if context.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    context.setCheckpointDir(folder)
