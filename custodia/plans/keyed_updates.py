"""A batch of changes applied to keyed tables, so that only the touched parts are rewritten."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import writes
from custodia.runtime import materialize
from custodia.sources import keyed_tables
from custodia.sources.portal_log import distinct_calls
from custodia.sources.tables import Tables

KEYED_TABLES = ("grades", "role_requests", "user_accounts", "student")
OPERATIONS = ["set_grade_published", "approve_role_request", "deny_role_request", "reclassify_student",
              "edit_student_profile"]


def create_keyed_tables(tables: Tables, folder: str, parts: int = keyed_tables.PARTS) -> None:
    """Write the tables that calls can change as keyed tables."""
    for name in KEYED_TABLES:
        keyed_tables.create(tables.get(name), name, os.path.join(folder, name), parts)


def apply_changes(spark: SparkSession, log: DataFrame, grants: DataFrame, folder: str, work: str) -> dict[str, list[int]]:
    """Apply publications, role decisions, level changes and student edits to the keyed tables in ``folder``.

    All calls are checked against the tables as they are, then applied in bulk.
    Returns the rewritten parts of each table.  Rejected calls are written to
    ``work`` with their reason.
    """
    def save(name: str, df: DataFrame) -> DataFrame:
        return materialize(spark, df, os.path.join(work, name))

    calls = save("calls", distinct_calls(log.where(F.col("operation").isin(OPERATIONS))))
    grades, requests, users, student = (
        keyed_tables.read(spark, name, os.path.join(folder, name)) for name in KEYED_TABLES)
    published = save("published", writes.publish_grades(calls, users, grants, grades))
    decided = save("decided", writes.decide_role_requests(calls, users, grants, requests))
    levels = save("levels", writes.reclassify_students(calls, student))
    edits = save("edits", writes.edit_student_profiles(calls, users, grants, student))
    for name, outcomes in {"published": published, "decided": decided, "edits": edits}.items():
        writes.rejected(outcomes).write.parquet(os.path.join(work, "rejected", name))

    accepted = decided.where(F.col("reject_reason").isNull())
    changes = {
        "grades": (published.where("final").select("grade_id"),
                   lambda rows: writes.apply_publications(rows, published)),
        "role_requests": (accepted.select("request_id"),
                          lambda rows: writes.apply_decisions(rows, users, decided)["role_requests"]),
        "user_accounts": (decided.where("final").select("user_id"),
                          lambda rows: writes.apply_decisions(requests, rows, decided)["user_accounts"]),
        "student": (levels.select("student_id").unionByName(edits.where("final").select("student_id")),
                    lambda rows: writes.apply_student_edits(writes.apply_reclassifications(rows, levels), edits)),
    }
    return {name: keyed_tables.update(name, os.path.join(folder, name), changed, rewrite)
            for name, (changed, rewrite) in changes.items()}


def part_states(spark: SparkSession, folder: str, rewritten: dict[str, list[int]]) -> DataFrame:
    """Rows of every part of the keyed tables, and whether the last batch rewrote it."""
    states = None
    for name, parts in rewritten.items():
        table = keyed_tables.read(spark, name, os.path.join(folder, name))
        counted = table.groupBy(F.regexp_extract(F.input_file_name(), r"/part=(\d+)/", 1).cast("int").alias("part")).agg(
            F.count("*").alias("rows_held"))
        state = counted.select(F.lit(name).alias("table_name"), "part", "rows_held",
                               F.col("part").isin(parts).alias("rewritten"))
        states = state if states is None else states.unionByName(state)
    return states
