"""Scratch locations for jobs that write intermediate tables or checkpoints.

Everything goes below the shared folder named by ``spark.checkpoint.dir``. On a
cluster that setting names storage every executor can reach; it is only set here
when the session left it unset (a local run or a test).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session: ``spark.checkpoint.dir``, else the
    folder given to ``setCheckpointDir``, else a new local one if Spark runs in one
    process. On a cluster without either it fails, as executors share no local folder."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getConf().get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"{_CONF} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="loglens-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{checkpoint_root(spark)}/loglens/{job}-{uuid.uuid4().hex[:12]}"
