"""Jobs over a whole log of writes: rejection summaries, a replay, governed extracts.

The replay gives the outcomes and tables of a call-by-call run without running
call by call.  Role changes, level changes, new grades and new role requests
become histories with the seqs between which each version holds, and every call
is joined to the versions at its own seq.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.errors import AccessDenied
from custodia.operators import reads, writes
from custodia.operators.history import SINCE, versions
from custodia.operators.policy import lookup_principal, require
from custodia.operators.role_changes import settle_roles
from custodia.runtime import materialize, new_run_folder
from custodia.schemas import WRITE_OPERATIONS
from custodia.sources.portal_log import distinct_calls
from custodia.sources.tables import Tables, conform


def _write_calls(spark: SparkSession, log: DataFrame, folder: str) -> DataFrame:
    """The distinct write calls, written by operation so that each check reads only its own."""
    (distinct_calls(log.where(F.col("seq").isNotNull() & F.col("operation").isin(WRITE_OPERATIONS)))
     .write.partitionBy("operation").parquet(folder))
    return spark.read.schema(log.schema).parquet(folder)


def _outcome_rows(op: str, outcomes: DataFrame) -> DataFrame:
    return outcomes.select("seq", F.lit(op).alias("operation"), "reject_reason")


def batch_outcomes(t: Tables, log: DataFrame) -> DataFrame:
    """(seq, operation, reject_reason) for every write call in ``log``, checked against ``t``."""
    u, g = t.user_accounts, t.proc_grants
    parts = [
        _outcome_rows("insert_grade",
                      writes.check_grade_entries(log, u, g, t.student, t.course)),
        _outcome_rows("set_grade_published", writes.publish_grades(log, u, g, t.grades)),
        _outcome_rows("record_attendance", writes.check_attendance_records(
            log, u, g, t.student, t.course, t.ta_course, t.enrollment)),
        _outcome_rows("request_role", writes.check_role_requests(log, u, g)),
        writes.decide_role_requests(log, u, g, t.role_requests)
        .select("seq", "operation", "reject_reason"),
        _outcome_rows("edit_student_profile",
                      writes.edit_student_profiles(log, u, g, t.student)),
        _outcome_rows("edit_my_profile", writes.edit_own_profiles(log, u, g)),
        _outcome_rows("reclassify_student", writes.check_reclassifications(log, t.student)),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected write calls per operation and reason (ACCEPTED for accepted)."""
    t = Tables(spark, root)
    folder = new_run_folder(spark, "rejection_summary")
    o = batch_outcomes(t, _write_calls(spark, t.portal_requests, folder))
    return (o.groupBy("operation", F.coalesce("reject_reason", F.lit("ACCEPTED")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("commands")))


def replay_request_log(spark: SparkSession, root: str, key: bytes,
                       out: str | None = None) -> DataFrame:
    """Replay all write calls in call order; write the resulting tables and all outcomes.

    Every call is checked against what the calls before it left: the caller's
    role, the student's level, the grades and role requests entered so far.
    Each table that calls can change is written once, to ``out/tables``.
    Returns one row per write call: seq, operation, reject_reason.
    """
    t = Tables(spark, root)
    g = t.proc_grants
    out = out or new_run_folder(spark, "replay_request_log")
    steps = os.path.join(out, "steps")
    log = _write_calls(spark, t.portal_requests, os.path.join(steps, "log"))

    def save(name: str, df: DataFrame) -> DataFrame:
        return materialize(spark, df, os.path.join(steps, name))

    asked, decided, users = settle_roles(spark, t.user_accounts, t.role_requests, g, log, steps)

    levels = save("levels", writes.check_reclassifications(log, t.student))
    new_levels = levels.where(F.col("reject_reason").isNull())
    students = versions(t.student.select("student_id", "clearance_level"), "student_id",
                        "clearance_level", new_levels)
    checked = save("checked_grades", writes.check_grade_entries(log, users, g, students, t.course))
    entered = save("entered_grades", writes.number_grade_entries(checked, t.grades))
    grade_ids = entered.where(F.col("reject_reason").isNull()).select(
        "grade_id", F.col("seq").alias(SINCE)).unionByName(
        t.grades.select("grade_id"), allowMissingColumns=True)
    published = save("publications", writes.publish_grades(log, users, g, grade_ids))
    checked = save("checked_attendance", writes.check_attendance_records(
        log, users, g, t.student, t.course, t.ta_course, t.enrollment))
    recorded = save("recorded_attendance", writes.number_attendance_records(checked, t.attendance))
    edits = save("student_edits", writes.edit_student_profiles(log, users, g, t.student))
    own = save("own_edits", writes.edit_own_profiles(log, users, g))

    def appended(name: str, rows: DataFrame) -> DataFrame:
        return t.get(name).unionByName(conform(rows, name))

    last_levels = new_levels.groupBy("student_id").agg(
        F.max_by("clearance_level", "seq").alias("clearance_level"))
    tables = writes.apply_decisions(appended("role_requests", writes.new_request_rows(asked)),
                                    t.user_accounts, decided)
    tables |= writes.apply_profile_edits(writes.apply_reclassifications(t.student, last_levels),
                                         t.instructor, tables["user_accounts"], edits, own)
    tables["grades"] = writes.apply_publications(
        appended("grades", writes.new_grade_rows(entered, key)), published)
    tables["attendance"] = appended("attendance", writes.new_attendance_rows(recorded))
    for name, df in tables.items():
        df.write.parquet(os.path.join(out, "tables", name))

    outcomes = [_outcome_rows(op, df) for op, df in {
        "reclassify_student": levels, "insert_grade": entered, "set_grade_published": published,
        "record_attendance": recorded, "request_role": asked, "edit_student_profile": edits,
        "edit_my_profile": own}.items()]
    outcomes.append(decided.select("seq", "operation", "reject_reason"))
    return materialize(spark, reduce(DataFrame.unionByName, outcomes), os.path.join(out, "outcomes"))


def _own_profile(t: Tables, who: int) -> DataFrame:
    require(t.user_accounts, t.proc_grants, who, "view_my_profile")
    return reads.unified_profiles(t.user_accounts, t.student).where(F.col("user_id") == F.lit(who))


def governed_extract(spark: SparkSession, root: str, who: int, key: bytes,
                     out: str | None = None) -> DataFrame:
    """Write every table ``who`` may see, filtered and decrypted as the reads allow.

    Returns one row per written table with its row count.  Tables the
    principal may not read are simply absent from the folder.
    """
    t = Tables(spark, root)
    out = out or new_run_folder(spark, f"governed_extract-{who}")
    p = lookup_principal(t.user_accounts, who)
    u, g = t.user_accounts, t.proc_grants
    candidates = {
        "public_courses": lambda: reads.public_courses(t.course, u, g, who),
        "grades": lambda: (reads.grades_staff(t.grades, u, g, who, key)
                           if p and p.role in ("Admin", "Instructor")
                           else reads.grades_student(t.grades, u, g, who, key)),
        "attendance": lambda: (
            reads.attendance_ta(t.attendance, t.student, t.ta_course, u, g, who)
            if p and p.role == "TA" else
            reads.attendance_student(t.attendance, t.student, u, g, who)
            if p and p.role == "Student" else
            reads.attendance_staff(t.attendance, t.student, u, g, who)),
        "users": lambda: reads.list_users(u, g, who),
        "pending_requests": lambda: reads.pending_requests(t.role_requests, u, g, who),
        "student_profiles": lambda: reads.readable_profiles(t.student, u, g, t.ta_course, t.enrollment, who),
        "my_profile": lambda: _own_profile(t, who),
    }
    written = []
    for name, build in candidates.items():
        try:
            df = build()
        except AccessDenied:
            continue
        path = os.path.join(out, name)
        df.write.parquet(path)
        written.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "table_name string, row_count long")

