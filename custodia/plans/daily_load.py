"""Daily loads: each day's accepted calls are appended to live tables that keep growing.

A live table is one Parquet folder with old and new rows together.  Besides the
table's own columns it has ``seq``, the call that made a row, and ``loaded_on``,
the UTC day whose load appended it, by which the folder is partitioned; both are
NULL for rows from before the first load.  Beside the tables lies a record of
the loaded days with the last id that each day gave out, so a load neither
repeats a day nor reads old rows.

A load that was stopped can be run again.  Its days are not in the record yet, so
they are numbered as before, and only calls whose rows did not arrive are
appended.  A day must be complete when it is loaded: later calls for it would
be left out.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from custodia.operators import writes
from custodia.operators.ids import max_id
from custodia.runtime import materialize, new_run_folder
from custodia.schemas import SCHEMAS, primary_key
from custodia.sources.portal_log import distinct_calls
from custodia.sources.tables import Tables

RECORD = "loaded_days"
RECORD_SCHEMA = "table_name string, loaded_on date, last_id long"
REJECTED = "rejected"
REJECTED_SCHEMA = "seq long, operation string, reject_reason string, loaded_on date"


class Entry(NamedTuple):
    """How calls of one operation become rows of a live table."""

    operation: str
    check: Callable[[Tables, DataFrame], DataFrame]
    rows: Callable[..., DataFrame]


def entries(key: bytes) -> dict[str, Entry]:
    """The live tables and the calls that add to them."""
    return {
        "grades": Entry(
            "insert_grade",
            lambda t, calls: writes.check_grade_entries(calls, t.user_accounts, t.proc_grants, t.student, t.course),
            lambda numbered, *kept: writes.new_grade_rows(numbered, key, *kept)),
        "attendance": Entry(
            "record_attendance",
            lambda t, calls: writes.check_attendance_records(
                calls, t.user_accounts, t.proc_grants, t.student, t.course, t.ta_course, t.enrollment),
            writes.new_attendance_rows),
        "role_requests": Entry(
            "request_role",
            lambda t, calls: writes.check_role_requests(calls, t.user_accounts, t.proc_grants),
            writes.new_request_rows),
    }


LIVE_TABLES = ("grades", "attendance", "role_requests")


def start_live_tables(tables: Tables, live: str) -> None:
    """Copy the tables as they stand to the new folder ``live`` and start the record of loaded days."""
    last_ids = []
    for name in LIVE_TABLES:
        (tables.get(name).withColumns({"seq": F.lit(None).cast("long"), "loaded_on": F.lit(None).cast("date")})
         .write.partitionBy("loaded_on").parquet(os.path.join(live, name)))
        last_ids.append((name, None, max_id(tables.get(name), primary_key(name))))
    tables.spark.createDataFrame([], REJECTED_SCHEMA).write.parquet(os.path.join(live, REJECTED))
    tables.spark.createDataFrame(last_ids, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(live, RECORD))


def read_live(spark: SparkSession, live: str, name: str) -> DataFrame:
    """A live table, or the record or rejected calls beside them."""
    schema = {RECORD: RECORD_SCHEMA, REJECTED: REJECTED_SCHEMA}.get(name) or StructType(
        [*SCHEMAS[name].fields]).add("seq", LongType()).add("loaded_on", DateType())
    return spark.read.schema(schema).parquet(os.path.join(live, name))


def _append_missing(rows: DataFrame, live: str, name: str, first_day) -> None:
    """Append the rows whose call has none yet; only the partitions from ``first_day`` on are read.

    Rebalancing gives each day few files and splits a day with many rows.
    """
    arrived = read_live(rows.sparkSession, live, name).where(F.col("loaded_on") >= F.lit(first_day)).select("seq")
    (rows.join(arrived, "seq", "left_anti").hint("rebalance", "loaded_on")
     .write.mode("append").partitionBy("loaded_on").parquet(os.path.join(live, name)))


def load_days(tables: Tables, live: str, key: bytes, log: DataFrame | None = None) -> None:
    """Append the accepted calls of every day in the log that is not loaded yet, in day order.

    A call belongs to the UTC day on which it was received.  New ids follow the
    day, then the call's seq, so a late call gets a later id than its seq
    suggests.  Checks see the accounts, students, courses and assignments of
    ``tables``.  Rejected calls are kept with their reason.
    """
    spark, kinds = tables.spark, entries(key)
    work = new_run_folder(spark, "load_days")
    record = read_live(spark, live, RECORD)
    loaded = record.where(F.col("loaded_on").isNotNull()).select("loaded_on").distinct()
    log = tables.portal_requests if log is None else log
    calls = distinct_calls(log.where(F.col("operation").isin([e.operation for e in kinds.values()]))
                           .withColumn("loaded_on", F.to_date("received_at"))
                           .join(F.broadcast(loaded), "loaded_on", "left_anti"))
    calls = materialize(spark, calls, os.path.join(work, "calls"))
    first_day = calls.agg(F.min("loaded_on")).first()[0]
    if first_day is None:
        return
    last_ids = dict(record.groupBy("table_name").agg(F.max("last_id")).collect())
    days = calls.select("seq", "loaded_on")
    loads = []
    for name, entry in kinds.items():
        id_col = primary_key(name)
        checked = materialize(spark, entry.check(tables, calls).join(days, "seq"), os.path.join(work, name, "checked"))
        numbered = materialize(
            spark, writes.number_accepted(checked, id_col, last_ids[name], first_by="loaded_on"),
            os.path.join(work, name, "numbered"))
        _append_missing(entry.rows(numbered, "seq", "loaded_on"), live, name, first_day)
        _append_missing(writes.rejected(numbered).select(
            "seq", F.lit(entry.operation).alias("operation"), "reject_reason", "loaded_on"), live, REJECTED, first_day)
        loads.append(numbered.groupBy("loaded_on").agg(F.max(id_col).alias("last_id"))
                     .select(F.lit(name).alias("table_name"), "loaded_on", "last_id"))
    # The days count as loaded with this one file, after all their rows have arrived.
    (loads[0].unionByName(loads[1]).unionByName(loads[2]).coalesce(1)
     .write.mode("append").parquet(os.path.join(live, RECORD)))


def live_rows(spark: SparkSession, live: str) -> DataFrame:
    """Every row of the live tables: ``table_name``, ``row_id``, and the call and day that added it."""
    first, *others = (
        read_live(spark, live, name).select(F.lit(name).alias("table_name"), F.col(primary_key(name)).alias("row_id"),
                                            "seq", "loaded_on") for name in LIVE_TABLES)
    for other in others:
        first = first.unionByName(other)
    return first
