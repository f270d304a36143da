"""Exactly-once micro-batch outputs for ``foreachBatch`` sinks.

Structured Streaming may run a micro-batch again after a failure or restart,
with the same batch id and the same input.  Each try to write a batch goes to a
folder of its own, ``batch_id=N/attempt=X``, which Spark marks with a
``_SUCCESS`` file once it is complete.  Readers see only complete folders, and a
batch that has one is not written again; what a crash left half written stays
unseen.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def complete_folders(spark: SparkSession, root: str, name: str, batch: str = "*") -> list[str]:
    """The completely written folders of one output, of all its batches or of one."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        os.path.join(root, name, f"batch_id={batch}", "attempt=*", "_SUCCESS"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getParent().toString() for f in fs.globStatus(path) or []]


def committed(spark: SparkSession, root: str, names: list[str], batch_id: int) -> bool:
    """True when every named output of this batch was written completely."""
    return all(complete_folders(spark, root, n, str(batch_id)) for n in names)


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    """Write one output of one micro-batch, unless a complete copy already exists."""
    if not committed(df.sparkSession, root, [name], batch_id):
        df.write.mode("errorifexists").parquet(
            os.path.join(root, name, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}"))


def read_output(spark: SparkSession, root: str, name: str, before: int | None = None) -> DataFrame | None:
    """The complete batches of one output, or those before one batch; None when there are none."""
    folders = [f for f in complete_folders(spark, root, name)
               if before is None or int(re.search(r"/batch_id=(\d+)/attempt=", f)[1]) < before]
    return spark.read.parquet(*folders) if folders else None
