"""Session helpers: where jobs put their intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage that every executor can reach, and a
    session without it is refused. Only a local session (as in tests) that has none gets a fresh
    local folder, set as its checkpoint folder so later calls in the same session agree.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
    local = tempfile.mkdtemp(prefix="trialframe-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/trialframe/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table ``name`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
