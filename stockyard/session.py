"""Session helpers: where jobs put the tables and checkpoints they write.

Jobs never use a machine-local temporary folder.  Everything they write goes
below the shared folder named by the session setting ``spark.checkpoint.dir``
(the folder every executor can reach), or below a root the caller passes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session, falling back to the
    SparkContext's checkpoint directory.  Raises when neither is set, because a
    guessed local folder would not be visible to the executors of a cluster.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/stockyard/{name}/{uuid.uuid4().hex}"


def cut_lineage(df, name: str = "stage"):
    """Materialise a DataFrame as Parquet in the shared folder and read it back.

    Used where a plan would otherwise recompute an expensive branch several
    times, or read a path it is about to replace.  One write computes the plan
    once (a reliable ``checkpoint()`` of an uncached plan computes it twice),
    the files survive the loss of any executor, and later reads are columnar
    and pruned.
    """
    path = new_run_dir(df.sparkSession, f"stages/{name}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
