"""Scratch storage for sinks, streams and lineage cuts.

Jobs that write (exports, merged tables, stream sinks and checkpoints) put
their files under the shared folder the session names in
``spark.checkpoint.dir``, never in a machine-local temporary folder, so
that every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder all executors share"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/reelframe/{job}-{uuid.uuid4().hex}"
