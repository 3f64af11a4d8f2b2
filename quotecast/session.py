"""Session settings and the shared work folder.

All timestamps are UTC.  Jobs that persist something (saved models, stream
checkpoints, result tables) write below the folder the cluster names in
``spark.checkpoint.dir``; on a cluster that is shared storage every executor
can reach.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def builder(master: str | None = None, app: str = "quotecast", shuffle_partitions: int | None = None):
    """A session builder with the settings the jobs assume."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone; every parse and truncation is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder, as set in ``spark.checkpoint.dir``.

    Where it is unset, a session that runs in a single process gets a folder
    of its own; on a cluster that would be one disk of many, so it is an error.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="quotecast-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written to the checkpoint folder and read from there, so that nothing computes them again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<checkpoint root>/quotecast``."""
    return "/".join([checkpoint_root(spark), "quotecast", *parts])


def written(spark: SparkSession, rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a job's result table for an input folder and return it as read back.

    Every run writes to a new folder, so earlier results stay readable.
    """
    path = work_path(spark, "tables", source_tag(folder), name, uuid.uuid4().hex)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def source_tag(path: str) -> str:
    """A short stable tag for an input folder, so state of different inputs never mixes.

    Addresses such as ``s3a://...`` are taken as they are; a local path is made absolute.
    """
    place = path.rstrip("/") if "://" in path else os.path.abspath(path)
    return hashlib.sha1(place.encode()).hexdigest()[:12]
