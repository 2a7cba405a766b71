"""Shared scratch space for jobs that write tables.

Jobs that build a store of their own write under the folder the cluster names
in `spark.checkpoint.dir`, which is shared by every executor; a folder local
to one machine would not survive the loss of that machine. Each run takes a
fresh sub-folder, so runs never see each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; raises when the session names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job `name` under the shared folder."""
    return f"{shared_folder(spark)}/barlake-runs/{name}-{uuid.uuid4().hex}"
