"""Working folders for jobs, taken under the cluster's shared ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from edflow.sources.tables import COMPRESSION


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A local-mode session without it
    (a laptop or a test) gets a fresh private temporary folder, recorded in
    the session so later jobs of the session share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="edflow-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/edflow-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a fresh run folder and read it back.

    Several readers then share one computation, and a job that loses an executor rereads the table instead of
    repeating the work behind it.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
