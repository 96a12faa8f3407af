"""Where a job writes the files it makes: stages, exports and snapshots.

Outputs go below the session's ``spark.checkpoint.dir``, which on a cluster
names a folder every executor can reach. Each run takes a fresh subfolder,
so nothing a run reads is ever overwritten by the same run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a scratch folder is
    made and registered; on a cluster an unset value is an error, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="logweave-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run's outputs."""
    return os.path.join(checkpoint_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df, label: str):
    """Write ``df`` as a Parquet table in a new run folder and return the table read back.

    This cuts the lineage: later steps read the written files, so a lost
    executor never makes Spark recompute the plan behind them.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
