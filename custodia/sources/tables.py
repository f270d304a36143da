"""Typed reads of the record tables and writes of new table states.

Tables are Parquet, one folder or file per table under a root path.  Reads
always pass the explicit schema, so nothing is inferred and column pruning and
filter pushdown reach the scan; files written before a column was added (the
account profile columns, for instance) read that column as NULL.  Parquet tables cannot be updated in place, so
write jobs produce a new table state in a new folder (copy-on-write) or append
new files to a table folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.schemas import DEFAULTS, SCHEMAS


def table_path(root: str, name: str) -> str:
    """``root/name.parquet`` when it exists (a file or folder), else ``root/name``."""
    p = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(p):
        return p
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one record table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root folder: ``Tables(spark, root).grades``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a DataFrame to a table's schema: missing columns become NULL, extra ones drop."""
    cols = []
    present = set(df.columns)
    for f in SCHEMAS[name].fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def ntz_literal(value) -> "F.Column":
    """A wall-clock ``timestamp_ntz`` literal, independent of any time zone setting."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def with_defaults(df: DataFrame, name: str, load_time) -> DataFrame:
    """Fill omitted values with the column defaults of table ``name``.

    A default of ``now`` takes ``load_time`` (a timestamp or a column).  The
    result has exactly the table's schema.
    """
    out = conform(df, name)
    now = load_time if hasattr(load_time, "alias") else ntz_literal(load_time)
    for col, default in DEFAULTS.get(name, {}).items():
        value = now if default == "now" else F.lit(default)
        dtype = SCHEMAS[name][col].dataType
        out = out.withColumn(col, F.coalesce(F.col(col), value.cast(dtype)))
    return out


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table state as Parquet."""
    df.write.mode(mode).parquet(path)


def append_rows(df: DataFrame, table_folder: str, name: str) -> None:
    """Append rows, cast to the table's schema, as new files of a table folder."""
    conform(df, name).write.mode("append").parquet(table_folder)
