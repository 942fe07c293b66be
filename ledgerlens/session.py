"""Session-level helpers: the shared work folder and output locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster this setting names durable shared storage and is used as
    is. Only when it is unset (a local session, a test) a private folder is
    created and registered, so that ``checkpoint()`` and written tables work.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
    if not path:
        path = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


def written(df, job: str):
    """Write the result table of a job to a folder of its own and read it."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df):
    """Write ``df`` as a table in the shared folder and read it back,
    cutting its lineage; used before iterative fits that scan the same
    input many times, so that a lost executor re-reads the files instead
    of recomputing the whole chain."""
    spark = df.sparkSession
    path = run_dir(spark, "stage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
