"""Session settings the jobs rely on."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so timestamps print and convert as UTC.

    Results never depend on the zone (windows and days are computed from epoch
    numbers), but displayed and collected timestamps do.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks and lineage-cutting tables are written below
    it, so they survive the loss of any executor. A cluster must name one; in
    local mode, where all tasks share this machine, a new temporary folder
    stands in.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
