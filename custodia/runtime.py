"""Where jobs put their outputs, and how they cut long lineages.

Job outputs and lineage cuts go under the shared folder that the cluster names
in ``spark.checkpoint.dir``.  Only when a session without one runs in
a single process (a local test session) does this module create one of its own;
on a cluster it raises an error.  Every run writes to a new,
uniquely named folder, so reruns never overwrite or delete earlier outputs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, created and set only when unset."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d and not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    if not d:
        d = tempfile.mkdtemp(prefix="custodia-")
        spark.sparkContext.setCheckpointDir(d)
    return d


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return os.path.join(shared_folder(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let queries that run inside remove their shuffle files when they end."""
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage.

    Later steps then read the written files instead of recomputing the plan,
    and a lost executor recomputes from these files, not from the sources.
    Nothing needs the shuffle files of the written step any more, so they are
    removed at once; a job of many steps holds those of one step at a time.
    """
    with _dropping_shuffles(spark):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
