"""Where jobs keep intermediate tables: the shared checkpoint folder the cluster names."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from ``spark.checkpoint.dir`` (or from a directory already given to the
    SparkContext). Jobs that cut lineage or keep streaming state need it. On a cluster it must be
    set; only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors before running this job"
            )
        # In local mode the one machine is the whole cluster, so a fresh local folder is shared.
        root = tempfile.mkdtemp(prefix="scorecraft-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/scorecraft/{name}-{uuid.uuid4().hex[:12]}"


def stored(df):
    """``df`` written to a fresh folder and read back.

    Jobs use it for intermediate tables that they read several times. Unlike a cached table, it is
    never taken for the current content of an input that has changed since.
    """
    path = scratch_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
