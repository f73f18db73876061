"""Where streaming jobs keep their checkpoints and sinks.

Checkpoints and sinks must live on storage every executor and every restart
of the driver can reach.  A cluster names that folder in
``spark.checkpoint.dir``; jobs read it from the session.  Only a local-mode
session without the setting (a developer laptop, a test) gets a fresh
private folder, recorded back into the session so later jobs share it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for streaming checkpoints and sinks")
    root = tempfile.mkdtemp(prefix="cardsentry-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + f"/cardsentry/{job}/{uuid.uuid4().hex}"


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts]) if "://" in base else os.path.join(base, *parts)
