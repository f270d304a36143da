"""Tables that keyed updates rewrite only in part.

The rows of such a table are spread over parts by a hash of their primary key.
An update reads and writes only the parts that hold a changed row; the files of
all other parts stay as they are.

No file is ever overwritten.  Rewritten parts go to a new folder, and a small
version file, written last, names the folder of every part.  Readers see the
newest version, so an update counts in full or, if it was stopped, not at all.
Readers that started earlier keep their version.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.schemas import SCHEMAS, primary_key
from custodia.streaming.sinks import complete_folders, write_batch

# Enough parts for a few hundred MB each in tables of some 100 GB; larger tables take more.
PARTS = 512
VERSIONS = "versions"


def part_of(name: str, parts: int) -> Column:
    """The part that a row of table ``name`` belongs to."""
    return F.pmod(F.xxhash64(primary_key(name)), F.lit(parts)).cast("int")


def _newest(spark: SparkSession, folder: str, before: int | None) -> tuple[int, list[tuple[int, str]], int]:
    """The newest version's number, the folder of each of its parts, and how many parts there can be."""
    found = {int(re.search(r"/batch_id=(\d+)/", f)[1]): f for f in complete_folders(spark, folder, VERSIONS)}
    version = max(n for n in found if before is None or n < before)
    rows = spark.read.parquet(found[version]).collect()
    return version, [(r.part, r.path) for r in rows if r.path], rows[0].parts


def _write_parts(df: DataFrame, name: str, parts: int, folder: str) -> dict[int, str]:
    """Write rows by part below a new folder; return the folders of the parts that have rows."""
    new = os.path.join(folder, "parts", uuid.uuid4().hex)
    (df.withColumn("part", part_of(name, parts)).hint("rebalance", "part")
     .write.partitionBy("part").parquet(new))
    present = df.sparkSession.read.schema("part int").parquet(new).distinct().collect()
    return {r.part: os.path.join(new, f"part={r.part}") for r in present}


def _write_version(spark: SparkSession, folder: str, version: int, paths: dict[int, str], parts: int) -> None:
    # A row without a path keeps the number of parts on record when the table is empty.
    rows = [(part, path, parts) for part, path in sorted(paths.items())] or [(None, None, parts)]
    write_batch(spark.createDataFrame(rows, "part int, path string, parts int").coalesce(1), folder, VERSIONS, version)


def create(df: DataFrame, name: str, folder: str, parts: int = PARTS) -> None:
    """Write record table ``name`` as a keyed table to the new folder ``folder``."""
    _write_version(df.sparkSession, folder, 0, _write_parts(df, name, parts, folder), parts)


def _read(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    return (spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths
            else spark.createDataFrame([], SCHEMAS[name]))


def read(spark: SparkSession, name: str, folder: str, before: int | None = None) -> DataFrame:
    """The newest version of a keyed table, or the newest before a given one."""
    return _read(spark, name, [path for _, path in _newest(spark, folder, before)[1]])


def update(name: str, folder: str, changed: DataFrame, rewrite: Callable[[DataFrame], DataFrame],
           version: int | None = None) -> list[int]:
    """Pass the parts that hold the ``changed`` keys through ``rewrite``; return which parts these are.

    ``changed`` has the table's primary key.  ``rewrite`` takes rows of the table
    and returns them with the changes made; it sees whole parts only, and may
    add rows whose keys are among the changed ones.  One update runs at a time.

    An update that can be tried again names its ``version``, a growing number.
    It then starts from the version before, and counts once.
    """
    spark = changed.sparkSession
    newest, current, parts = _newest(spark, folder, version)
    keys = changed.select(part_of(name, parts).alias("part")).distinct()
    touched = {r.part for r in keys.collect()}
    if touched:
        new = _write_parts(rewrite(_read(spark, name, [path for part, path in current if part in touched])),
                           name, parts, folder)
        _write_version(spark, folder, newest + 1 if version is None else version,
                       {part: path for part, path in current if part not in touched} | new, parts)
    return sorted(touched)
