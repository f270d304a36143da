"""Ordered deletions over all declared references.

Orders name courses, accounts, students and instructors to delete.  A deleted
row takes the rows along that refer to it by a cascading reference.  Any other
reference to it holds it: it stays until the referring row has gone, by an
order of its own or with a row that takes it along.

Orders count one after another, but aren't run one after another.  Each attempt
to delete a row has a place in time; a row goes at its first attempt after the
last of its holders.  These times are worked out in passes from the rows that
nothing holds, until a pass finds nothing new.  The number of passes follows the
longest chain of rows that hold each other, not the number of orders.
"""

from __future__ import annotations

import os
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators.joins import bounded_broadcast
from custodia.runtime import materialize
from custodia.schemas import CASCADING_REFERENCES, RECORD_TABLES, REFERENCES, primary_key

# Tables whose rows can be ordered deleted, in the order in which one order deletes them.
ORDERED_TABLES = ["course", "user_accounts", "student", "instructor"]
TIMES = "table_name string, row_id long, at long"


def attempts(orders: DataFrame) -> DataFrame:
    """One row per row that an order names: order_id, table_name, row_id and its place in time ``at``."""
    named = F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.col(primary_key(name)).alias("row_id"),
                 (F.col("order_id") * len(ORDERED_TABLES) + place).alias("at"))
        for place, name in enumerate(ORDERED_TABLES)])
    return orders.select("order_id", F.inline(named)).where(F.col("row_id").isNotNull())


def named_rows(tables: dict[str, DataFrame], tried: DataFrame) -> DataFrame:
    """The named rows that exist: table_name, row_id."""
    return reduce(DataFrame.unionByName, (
        tables[name].select(F.lit(name).alias("table_name"), F.col(primary_key(name)).alias("row_id"))
        .join(bounded_broadcast(_of(tried, name).select("row_id").distinct()), "row_id", "left_semi").distinct()
        for name in ORDERED_TABLES))


def _of(rows: DataFrame, name: str) -> DataFrame:
    return rows.where(F.col("table_name") == name).drop("table_name")


def _removers(child: str) -> dict[str, str]:
    """The ordered tables whose deleted rows remove rows of ``child``, and the columns that name them."""
    own = {child: primary_key(child)} if child in ORDERED_TABLES else {}
    return own | {parent: column for table, column, parent, _ in REFERENCES
                  if table == child and (child, column) in CASCADING_REFERENCES}


def holders(tables: dict[str, DataFrame], named: DataFrame) -> DataFrame:
    """What holds each named row: table_name, row_id, and per ordered table the named row that would end the hold.

    Only named rows can ever go, so other ids become NULL, and the many rows
    that refer to a busy account shrink to few.
    """
    found = []
    for child, column, parent, _ in REFERENCES:
        if (child, column) in CASCADING_REFERENCES:
            continue
        removers = _removers(child)
        rows = tables[child].select(F.col(column).alias("held"), *[
            F.col(c).alias(f"by_{name}") for name, c in removers.items()])
        rows = rows.join(bounded_broadcast(_of(named, parent).withColumnRenamed("row_id", "held")), "held", "left_semi")
        for name in removers:
            ends = _of(named, name).select(F.col("row_id").alias(f"by_{name}"), F.lit(True).alias("__named"))
            rows = rows.join(bounded_broadcast(ends), f"by_{name}", "left").withColumn(
                f"by_{name}", F.when(F.col("__named"), F.col(f"by_{name}"))).drop("__named")
        found.append(rows.select(F.lit(parent).alias("table_name"), F.col("held").alias("row_id"), *[
            (F.col(f"by_{name}") if name in removers else F.lit(None).cast("long")).alias(f"by_{name}")
            for name in ORDERED_TABLES]).distinct())
    return reduce(DataFrame.unionByName, found)


def _next_times(held: DataFrame, tried: DataFrame, times: DataFrame) -> DataFrame:
    """When each row goes, if its holders go at ``times``: the first attempt after the last of them."""
    for name in ORDERED_TABLES:
        held = held.join(_of(times, name).select(F.col("row_id").alias(f"by_{name}"), F.col("at").alias(f"at_{name}")),
                         f"by_{name}", "left")
    gone = F.least(*[f"at_{name}" for name in ORDERED_TABLES])
    free = held.groupBy("table_name", "row_id").agg(
        F.max(gone).alias("free_at"), F.bool_or(gone.isNull()).alias("kept"))
    open_to = F.col("kept").isNull() | (~F.col("kept") & (F.col("at") > F.col("free_at")))
    return (tried.join(free, ["table_name", "row_id"], "left").where(open_to)
            .groupBy("table_name", "row_id").agg(F.min("at").alias("at")))


def deletion_times(spark: SparkSession, tables: dict[str, DataFrame], tried: DataFrame, named: DataFrame,
                   folder: str) -> DataFrame:
    """When each deleted row goes: table_name, row_id, at."""
    held = materialize(spark, holders(tables, named), os.path.join(folder, "holders"))
    existing = tried.join(named, ["table_name", "row_id"], "left_semi")
    times = spark.createDataFrame([], TIMES)
    for n in count():
        found = materialize(spark, _next_times(held, existing, times), os.path.join(folder, f"times-{n}"))
        differing = found.unionByName(times).groupBy("table_name", "row_id", "at").count().where(F.col("count") != 2)
        if differing.isEmpty():
            return found
        times = found


def with_removal(name: str, table: DataFrame, times: DataFrame) -> DataFrame:
    """The table with ``removed_at``: when the first deleted row takes each of its rows along; NULL for rows that stay."""
    removers = _removers(name)
    for parent, column in removers.items():
        ends = _of(times, parent).select(F.col("row_id").alias(column), F.col("at").alias(f"__{parent}"))
        table = table.join(bounded_broadcast(ends), column, "left")
    columns = [F.col(f"__{parent}") for parent in removers]
    return (table.withColumn("removed_at", F.least(*columns) if len(columns) > 1 else columns[0])
            .drop(*[f"__{parent}" for parent in removers]))


def purge(spark: SparkSession, tables: dict[str, DataFrame], orders: DataFrame, out: str) -> DataFrame:
    """Carry out the orders and write the record tables without the deleted rows to ``out/tables``.

    Returns one row per named row: order_id, table_name, row_id, ``outcome`` and
    ``removed_rows``, the rows that went along with it.  NOT_FOUND: no such row
    is left; BLOCKED: a row still left holds it, so it stays with all that
    belongs to it; else DELETED.
    """
    tried = materialize(spark, attempts(orders), os.path.join(out, "attempts"))
    named = materialize(spark, named_rows(tables, tried), os.path.join(out, "named"))
    times = deletion_times(spark, tables, tried, named, out)

    removed = []
    for name in RECORD_TABLES:
        marked = with_removal(name, tables[name], times)
        marked.where(F.col("removed_at").isNull()).select(tables[name].columns).write.parquet(
            os.path.join(out, "tables", name))
        if name not in ORDERED_TABLES:
            removed.append(marked.where(F.col("removed_at").isNotNull()).groupBy(F.col("removed_at").alias("at"))
                           .agg(F.count("*").alias("rows")))
    removed = reduce(DataFrame.unionByName, removed).groupBy("at").agg(F.sum("rows").alias("removed_rows"))
    gone = named.join(times.withColumnRenamed("at", "gone_at"), ["table_name", "row_id"], "left").withColumn(
        "exists", F.lit(True))
    outcome = (F.when(F.col("exists").isNull() | (F.col("gone_at") < F.col("at")), "NOT_FOUND")
               .when(F.col("gone_at") == F.col("at"), "DELETED").otherwise("BLOCKED"))
    return materialize(
        spark, tried.join(gone, ["table_name", "row_id"], "left").join(removed, "at", "left").select(
            "order_id", "table_name", "row_id", outcome.alias("outcome"),
            F.coalesce("removed_rows", F.lit(0)).alias("removed_rows")), os.path.join(out, "outcomes"))
