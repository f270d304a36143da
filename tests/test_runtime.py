"""How jobs write their steps."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from custodia.runtime import materialize, new_run_folder


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles().mkString("\n").split("\n")
    return {f for f in files if os.path.basename(f).startswith("shuffle_")}


def test_a_written_step_leaves_no_shuffle_files(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = _shuffle_files(spark), spark.conf.get(key, None)
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    written = materialize(spark, rows, os.path.join(new_run_folder(spark, "step"), "rows"))
    assert {r["k"]: r["count"] for r in written.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}
    assert _shuffle_files(spark) <= before
    assert spark.conf.get(key, None) == setting
