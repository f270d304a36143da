"""Lookup tables whose rows change while a log of calls runs.

A history is a table with one row per version of a record.  ``since_seq`` names
the call that made the version and ``until_seq`` the call that replaced it;
NULL means from the start, or to the end.  A call sees what earlier calls left,
never its own effect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SINCE = "since_seq"
UNTIL = "until_seq"


def bounds(rows: DataFrame) -> list[str]:
    """The version bounds that ``rows`` has; none for a plain table."""
    return [c for c in (SINCE, UNTIL) if c in rows.columns]


def versions(table: DataFrame, key: str, column: str, changes: DataFrame) -> DataFrame:
    """The history of ``table`` under changes (seq, ``key``, ``column``), one per seq.

    Only the changes are ordered, so the table itself is joined and never sorted.
    """
    first = changes.groupBy(key).agg(F.min("seq").alias(UNTIL))
    original = table.join(first, key, "left").withColumn(SINCE, F.lit(None).cast("bigint"))
    later = changes.select(
        key, column, F.col("seq").alias(SINCE),
        F.lead("seq").over(Window.partitionBy(key).orderBy("seq")).alias(UNTIL))
    return original.unionByName(table.drop(column).join(later, key))


def left_lookup(calls: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of calls to the rows with their keys; of a history, to the version at their seq."""
    limits = bounds(rows)
    if not limits:
        return calls.join(rows, keys, "left")
    renamed = rows.withColumnsRenamed({k: f"__{k}" for k in keys})
    conditions = [F.col(k) == F.col(f"__{k}") for k in keys]
    if SINCE in limits:
        conditions.append(F.col(SINCE).isNull() | (F.col(SINCE) < F.col("seq")))
    if UNTIL in limits:
        conditions.append(F.col(UNTIL).isNull() | (F.col("seq") <= F.col(UNTIL)))
    return (calls.join(renamed, reduce(lambda a, b: a & b, conditions), "left")
            .drop(*[f"__{k}" for k in keys], *limits))
