"""Session helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


# Folders named since the innermost ``scratch_tables`` began.
_NAMED: ContextVar[list[str] | None] = ContextVar("named", default=None)


def get_session(app_name: str = "nightowl") -> SparkSession:
    """The active session, or a new one with adaptive execution on.

    Cluster settings (master, shuffle partitions, checkpoint folder) come from
    the submitting environment; nothing here overrides them.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data: ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage data write below this folder, which
    every executor can reach. It must be set by whoever runs the job.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        # A single-machine session has no other executors to share with.
        folder = tempfile.mkdtemp(prefix="nightowl-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name below the shared folder."""
    folder = os.path.join(shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}")
    if (named := _NAMED.get()) is not None:
        named.append(folder)
    return folder


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that ``fresh_dir`` named inside the block once it ends.

    What is needed later must be written to a folder named before the block. The
    driver's garbage is collected too, as Spark keeps shuffle files until then.
    """
    token = _NAMED.set(named := [])
    try:
        yield
    finally:
        _NAMED.reset(token)
        for folder in named:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        spark._jvm.System.gc()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read again.

    Cuts lineage like ``checkpoint()``. Loops use it because the optimizer then
    sees a plain scan with its real size, not all that earlier turns inferred.
    """
    written = fresh_dir(df.sparkSession, "stored")
    df.write.parquet(written)
    return df.sparkSession.read.schema(df.schema).parquet(written)
