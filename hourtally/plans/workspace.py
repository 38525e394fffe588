"""Shared working folders for jobs that write intermediate or final files.

Jobs write under the cluster's shared checkpoint folder (the session's
checkpoint directory or ``spark.checkpoint.dir``), never under a
machine-local temporary folder, so any executor can read what another one
wrote.  Without a configured folder a session on one machine gets a temporary
one; on a cluster that is an error, as executors could not share it.
"""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registering a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourtally-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/hourtally/{purpose}-{uuid.uuid4().hex}"
