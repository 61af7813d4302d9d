"""Session helpers: recommended settings and the shared work folder.

Jobs that cut lineage or stage output write below the folder the cluster
names in ``spark.checkpoint.dir``.  The library reads that setting and never
picks a machine-local folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; callers building their own session can apply them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def write_tasks(spark: SparkSession) -> int | None:
    """Number of tasks a partitioned write is spread over: the session's shuffle partition count.

    Writes name their partition count so adaptive execution keeps one task per
    output group instead of merging a small write into one task that then
    creates every folder and file alone.  ``None`` when the count is not a number.
    """
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error if none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for staged output")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/sensorlake/{label}-{uuid.uuid4().hex[:12]}"
