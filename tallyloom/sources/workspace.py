"""Working folders for jobs that keep state between runs.

Stateful jobs (upserts, stream checkpoints, staged totals files) keep their
files under the session's ``spark.checkpoint.dir``, the shared folder the
cluster names for checkpoints, so state survives the loss of any executor
or of the driver machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which must be configured.

    On a cluster it has to be a folder that all machines share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tallyloom/{name}-{uuid.uuid4().hex[:12]}"
