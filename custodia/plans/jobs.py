"""Whole jobs over a folder of record tables: ``job(spark, root) -> DataFrame``.

Each job reads the tables under ``root``, runs one operator over them in full
and returns its result.  Jobs that change tables also write their outputs
(new table states, appended rows, rejected calls) to a fresh run folder under
the session's shared checkpoint folder (:mod:`custodia.runtime`), and return
the outcome rows read back from what they wrote, so a caller's action never
recomputes the batch.

Governed reads run as the account ``who``, which has no default: a caller
without a signed-in account is refused.  :mod:`custodia.plans.reports` holds
scheduled reports that name their account themselves.

The table key, 64 hex digits, comes from the Spark conf ``custodia.table.key``
or the environment variable ``CUSTODIA_TABLE_KEY``.  Without one, jobs that
need it fail.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.errors import MissingKey
from custodia.functions import crypto
from custodia.operators import accounts, aggregates, constrained_load, disclosures, display, integrity, past_reads
from custodia.operators import purge, reads, reviews, rotation, writes
from custodia.operators.ids import assign_dense_ids, max_id
from custodia.operators import policy
from custodia.plans import daily_load, keyed_updates
from custodia.runtime import materialize, new_run_folder
from custodia.schemas import RECORD_TABLES
from custodia.sources import portal_log
from custodia.sources.tables import Tables, append_rows, ntz_literal, with_defaults

# A second key, for the key-rotation job's scheduled run.
ROTATION_KEY_HEX = "c0ffee00" * 8

# The institution's mail domain used for default profile emails.
MAIL_DOMAIN = "example.edu"

# The moment scheduled jobs treat as "now": the end of the records' activity period.
AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)


def table_key(spark: SparkSession) -> bytes:
    """The configured table key; raises MissingKey when there is none."""
    crypto.hide_keys_in_plans(spark)
    key = spark.conf.get("custodia.table.key", None) or os.environ.get("CUSTODIA_TABLE_KEY")
    if not key:
        raise MissingKey("set custodia.table.key or CUSTODIA_TABLE_KEY to the table key")
    return crypto.key_bytes(key)


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _record_tables(t: Tables) -> dict[str, DataFrame]:
    return {n: t.get(n) for n in RECORD_TABLES}


# ---------------------------------------------------------------- aggregates

def safe_avg_grades(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aggregates.safe_avg_grades(t.grades, table_key(spark))


def suppressed_courses(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.suppressed_courses(_t(spark, root).grades)


def safe_avg_by_department(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aggregates.safe_avg_by_department(t.grades, t.student, table_key(spark))


def safe_attendance_rate(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.safe_attendance_rate(_t(spark, root).attendance)


def dashboard_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aggregates.dashboard_counts(t.user_accounts, t.role_requests, t.grades)


def approx_distinct_attendees(spark: SparkSession, root: str) -> DataFrame:
    return aggregates.approx_distinct_attendees(_t(spark, root).attendance)


def approx_grade_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aggregates.approx_grade_quantiles(t.grades, table_key(spark))


# ---------------------------------------------------------------- governed reads

def list_users(spark: SparkSession, root: str, who: int) -> DataFrame:
    t = _t(spark, root)
    return reads.list_users(t.user_accounts, t.proc_grants, who)


def pending_requests(spark: SparkSession, root: str, who: int) -> DataFrame:
    t = _t(spark, root)
    return reads.pending_requests(t.role_requests, t.user_accounts, t.proc_grants,
                                  who)


def grades_staff(spark: SparkSession, root: str, who: int) -> DataFrame:
    t = _t(spark, root)
    return reads.grades_staff(t.grades, t.user_accounts, t.proc_grants,
                              who, table_key(spark))


def grades_student(spark: SparkSession, root: str, who: int) -> DataFrame:
    t = _t(spark, root)
    return reads.grades_student(t.grades, t.user_accounts, t.proc_grants,
                                who, table_key(spark))


def attendance_staff(spark: SparkSession, root: str, who: int,
                     student_id: str | None = None, course_id: str | None = None) -> DataFrame:
    t = _t(spark, root)
    return reads.attendance_staff(t.attendance, t.student, t.user_accounts, t.proc_grants,
                                  who, student_id, course_id)


def attendance_ta(spark: SparkSession, root: str, who: int,
                  student_id: str | None = None, course_id: str | None = None) -> DataFrame:
    t = _t(spark, root)
    return reads.attendance_ta(t.attendance, t.student, t.ta_course, t.user_accounts,
                               t.proc_grants, who, student_id, course_id)


def attendance_student(spark: SparkSession, root: str, who: int,
                       course_id: str | None = None) -> DataFrame:
    t = _t(spark, root)
    return reads.attendance_student(t.attendance, t.student, t.user_accounts, t.proc_grants,
                                    who, course_id)


def public_courses(spark: SparkSession, root: str, who: int) -> DataFrame:
    t = _t(spark, root)
    return reads.public_courses(t.course, t.user_accounts, t.proc_grants,
                                who)


def readable_profiles(spark: SparkSession, root: str, who: int) -> DataFrame:
    """Every student profile that ``who`` may open."""
    t = _t(spark, root)
    return reads.readable_profiles(t.student, t.user_accounts, t.proc_grants, t.ta_course, t.enrollment, who)


def search_listings(spark: SparkSession, root: str, who: int, attendance: str = "", users: str = "",
                    courses: str = "") -> DataFrame:
    """Search the attendance, user and course listings that ``who`` may read."""
    t = _t(spark, root)
    return display.search_listings(t, who, attendance, users, courses)


def search_rows(spark: SparkSession, root: str, who: int, q: str = "") -> DataFrame:
    t = _t(spark, root)
    return display.search_rows(t.grades, t.user_accounts, t.proc_grants, who,
                               q, table_key(spark))


def user_context(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reads.user_context(t.portal_requests, t.user_accounts)


def account_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reads.account_profiles(t.portal_requests, t.user_accounts, t.proc_grants)


def unified_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reads.unified_profiles(t.user_accounts, t.student)


def student_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reads.student_profiles(t.portal_requests, t.user_accounts, t.proc_grants, t.student,
                                  t.ta_course, t.enrollment)


def published_transcripts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reads.published_transcripts(t.grades, t.user_accounts, t.course, table_key(spark))


def attendance_visibility(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reads.attendance_visibility(t.attendance, t.student, t.ta_course, t.user_accounts)


def profile_visibility(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reads.profile_visibility(t.user_accounts, t.ta_course, t.enrollment, t.student)


def authorize_requests(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return policy.authorize_requests(t.portal_requests, t.user_accounts, t.proc_grants)


# ---------------------------------------------------------------- display and export

def label_rows(spark: SparkSession, root: str) -> DataFrame:
    return display.label_rows(_t(spark, root).attendance)


def export_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_run_folder(spark, "export_json")
    objs = materialize(spark, display.course_json(_t(spark, root).course),
                       os.path.join(out, "rows"))
    display.write_json_lines(objs, os.path.join(out, "json"))
    return objs


# ---------------------------------------------------------------- accounts and logins

def verify_credentials(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return accounts.verify_credentials(t.login_attempts, t.user_accounts, table_key(spark))


def resolve_logins(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return accounts.resolve_logins(t.login_attempts, t.user_accounts, table_key(spark))


def login_failures(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    resolved = accounts.resolve_logins(t.login_attempts, t.user_accounts, table_key(spark))
    return accounts.login_failure_bursts(accounts.failed_logins(resolved, t.login_attempts))


def shared_usernames(spark: SparkSession, root: str) -> DataFrame:
    return accounts.shared_usernames(_t(spark, root).user_accounts, table_key(spark))


def unlinked_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return accounts.unlinked_accounts(t.user_accounts, t.student, t.instructor)


def blank_password_accounts(spark: SparkSession, root: str) -> DataFrame:
    return accounts.blank_password_accounts(_t(spark, root).user_accounts, table_key(spark))


def backfill_profiles(spark: SparkSession, root: str, domain: str = MAIL_DOMAIN,
                      out: str | None = None) -> DataFrame:
    out = out or new_run_folder(spark, "backfill_profiles")
    users = materialize(spark, accounts.backfill_profiles(_t(spark, root).user_accounts, domain),
                        os.path.join(out, "user_accounts"))
    return users.select("user_id", "role", "full_name", "email")


# ---------------------------------------------------------------- crypto

def encrypt_columns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Encrypt student names and emails; writes the student table with ciphertext in their place."""
    key = table_key(spark)
    st = _t(spark, root).student
    enc = st.select(*[crypto.encrypt(F.col(c), key).alias(f"{c}_enc")
                      if c in ("full_name", "email") else F.col(c) for c in st.columns])
    out = out or new_run_folder(spark, "encrypt_columns")
    written = materialize(spark, enc, os.path.join(out, "student"))
    return written.select("student_id", "full_name_enc", "email_enc")


def decrypt_columns(spark: SparkSession, root: str) -> DataFrame:
    key = table_key(spark)
    st = _t(spark, root).student
    id_copy = crypto.decrypt_long(F.col("student_id_enc"), key)
    return st.select(
        "student_id", id_copy.alias("id_copy"),
        crypto.decrypt_text(F.col("phone_enc"), key).alias("phone"),
        F.when(id_copy.isNotNull(), id_copy == F.col("student_id")).alias("id_matches"))


def rotate_key(spark: SparkSession, root: str, new_key: str | bytes = ROTATION_KEY_HEX,
               out: str | None = None) -> DataFrame:
    """Re-encrypt the grade cells under ``new_key``; unreadable cells are copied unchanged.

    The table is written once, in one subfolder for rows with unreadable cells
    and one for all others.
    """
    key = table_key(spark)
    k2 = crypto.key_bytes(new_key)
    g = _t(spark, root).grades
    new_cells, unreadable, plain = {}, F.lit(False), g
    for c in ("student_id_enc", "grade_enc"):
        plain = plain.withColumn(f"__{c}", crypto.decrypt_text(F.col(c), key))
        bad = F.col(c).isNotNull() & F.col(f"__{c}").isNull()
        new_cells[c] = F.when(bad, F.col(c)).otherwise(crypto.encrypt(F.col(f"__{c}"), k2)).alias(c)
        unreadable = unreadable | bad
    rotated = plain.select(*[new_cells.get(n, F.col(n)) for n in g.columns],
                           unreadable.alias("unreadable"))
    out = out or new_run_folder(spark, "rotate_key")
    folder = os.path.join(out, "grades")
    rotated.write.partitionBy("unreadable").parquet(folder)
    return (spark.read.schema(rotated.schema).parquet(folder)
            .select("grade_id", "student_id_enc", "grade_enc", "unreadable"))


def resume_key_rotation(spark: SparkSession, grades: DataFrame, new_key: str | bytes = ROTATION_KEY_HEX,
                        out: str | None = None) -> DataFrame:
    """Finish a rotation of the grades that stopped halfway.

    Writes the table with every readable cell under ``new_key``, in subfolders
    by the columns that no key fits (mostly none), so that those cells are
    listed apart.  Returns every grade as it reads before any change, and the
    key it was found under.
    """
    old, new = table_key(spark), crypto.key_bytes(new_key)
    out = out or new_run_folder(spark, "resume_key_rotation")
    (rotation.finish_rotation(grades, old, new).write.partitionBy("unreadable")
     .parquet(os.path.join(out, "grades")))
    return rotation.readable_grades(grades, {rotation.NEW: new, rotation.OLD: old})


# ---------------------------------------------------------------- integrity

def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_row_rules(_record_tables(_t(spark, root)))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_unique_keys(_record_tables(_t(spark, root)))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_keys(_record_tables(_t(spark, root)))


def integrity_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    tabs = _record_tables(_t(spark, root))
    out = out or new_run_folder(spark, "integrity_audit")
    rr = materialize(spark, integrity.check_row_rules(tabs), os.path.join(out, "row_rules"))
    uk = materialize(spark, integrity.check_unique_keys(tabs), os.path.join(out, "unique_keys"))
    fk = materialize(spark, integrity.check_foreign_keys(tabs), os.path.join(out, "foreign_keys"))
    integrity.audit_rows(rr, uk, fk).write.parquet(os.path.join(out, "audit"))
    return integrity.integrity_summary(rr, uk, fk)


def grades_without_enrollment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    pairs = t.enrollment.select("student_id", "course_id")
    return (t.grades.select("grade_id", "student_id", "course_id")
            .join(pairs, ["student_id", "course_id"], "left_anti")
            .select("grade_id", "student_id", "course_id"))


def audit_attendance_recorders(spark: SparkSession, root: str) -> DataFrame:
    """Attendance rows whose recorder could not record them under today's accounts and grants."""
    t = _t(spark, root)
    a = (t.attendance.where(F.col("recorded_by_user_id").isNotNull())
         .select("attendance_id", "recorded_by_user_id", "course_id")
         .withColumn("operation", F.lit("record_attendance"))
         .withColumnRenamed("recorded_by_user_id", "actor_user_id"))
    from custodia.operators.policy import with_actor
    c = with_actor(a, t.user_accounts, t.proc_grants)
    assigned = (t.ta_course.select(F.col("ta_user_id").alias("actor_user_id"), "course_id")
                .dropDuplicates().withColumn("__assigned", F.lit(True)))
    c = c.join(assigned, ["actor_user_id", "course_id"], "left")
    issue = (F.when(~F.col("actor_known"), F.lit("UNKNOWN_USER"))
             .when(~F.col("allowed"), F.lit("ROLE_DENIED"))
             .when((F.col("actor_role") == "TA") & F.col("__assigned").isNull(),
                   F.lit("TA_NOT_ASSIGNED")))
    return (c.select("attendance_id", F.col("actor_user_id").alias("recorded_by_user_id"),
                     issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def cascade_delete(spark: SparkSession, root: str, targets: DataFrame | None = None,
                   out: str | None = None) -> DataFrame:
    """Purge students with their enrollments, grades and attendance.

    The scheduled purge targets students who hold no enrollment, plus student
    ids that child tables still name though the student row is gone.
    """
    t = _t(spark, root)
    if targets is None:
        never_enrolled = t.student.select("student_id").join(
            t.enrollment.select("student_id"), "student_id", "left_anti")
        dangling = (t.enrollment.select("student_id")
                    .unionByName(t.grades.select("student_id"))
                    .unionByName(t.attendance.select("student_id"))
                    .join(t.student.select("student_id"), "student_id", "left_anti"))
        targets = never_enrolled.unionByName(dangling)
    out = out or new_run_folder(spark, "cascade_delete")
    decided = materialize(spark, integrity.purge_outcomes(targets, t.student, t.user_accounts),
                          os.path.join(out, "decided"))
    result = materialize(spark, integrity.with_removed_rows(decided, {
        "removed_enrollments": t.enrollment, "removed_grades": t.grades, "removed_attendance": t.attendance}),
        os.path.join(out, "outcomes"))
    deleted = decided.where(F.col("outcome") == "DELETED").select("student_id")
    for name, table in (("student", t.student), ("enrollment", t.enrollment),
                        ("grades", t.grades), ("attendance", t.attendance)):
        table.join(deleted, "student_id", "left_anti").write.parquet(os.path.join(out, name))
    return result


def purge_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Carry out the ordered deletions of courses, accounts, students and instructors."""
    t = _t(spark, root)
    return purge.purge(spark, _record_tables(t), t.removal_orders, out or new_run_folder(spark, "purge_records"))


# ---------------------------------------------------------------- loads and ids

def load_with_defaults(spark: SparkSession, root: str, load_time: dt.datetime = AS_OF,
                       out: str | None = None) -> DataFrame:
    """Bulk-load exported enrollment rows, filling omitted dates with the load time."""
    out = out or new_run_folder(spark, "load_with_defaults")
    loaded = with_defaults(_t(spark, root).enrollment, "enrollment", load_time)
    folder = os.path.join(out, "enrollment")
    append_rows(loaded, folder, "enrollment")
    return spark.read.parquet(folder)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New ids for every distinct attendance call, after the largest existing attendance id."""
    t = _t(spark, root)
    calls = (t.portal_requests.where(F.col("operation") == "record_attendance")
             .select("seq").where(F.col("seq").isNotNull()).distinct())
    out = new_run_folder(spark, "assign_ids")
    calls = materialize(spark, calls, os.path.join(out, "calls"))
    return assign_dense_ids(calls, "seq", "new_id", max_id(t.attendance, "attendance_id"))


def stale_pending_requests(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                           days: int = 30) -> DataFrame:
    rr = _t(spark, root).role_requests
    now = ntz_literal(as_of)
    cutoff = now - F.expr(f"INTERVAL {int(days)} DAYS")
    age = F.expr("timestampdiff(DAY, request_date, __as_of)").cast("int")
    return (rr.where((F.col("status") == "Pending") & (F.col("request_date") <= cutoff))
            .withColumn("__as_of", now)
            .select("request_id", "user_id", "requested_role", age.alias("age_days")))


# ---------------------------------------------------------------- ingestion

def ingest_portal_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate the raw request log; write typed commands per operation and a quarantine."""
    t = _t(spark, root)
    out = out or new_run_folder(spark, "ingest_portal_requests")
    checked = portal_log.validated_calls(t.portal_requests)
    checked = materialize(spark, checked, os.path.join(out, "calls"))
    portal_log.write_ingested(checked, out)
    return checked.select("seq", "operation", "actor_user_id", "submitted_at", "received_at",
                          "status")


def parse_commands(spark: SparkSession, root: str) -> DataFrame:
    return portal_log.grade_entry_fields(_t(spark, root).portal_requests)


# ---------------------------------------------------------------- writes

def _calls(spark: SparkSession, t: Tables, out: str, *operations: str) -> DataFrame:
    """The distinct calls of these operations, written so that the log itself is read once."""
    own = t.portal_requests.where(F.col("operation").isin(list(operations)))
    return materialize(spark, portal_log.distinct_calls(own), os.path.join(out, "calls"))


def _append_job(spark, out, checked, number, outcome_cols, rows, table, table_name):
    checked = materialize(spark, checked, os.path.join(out, "checked"))
    numbered = materialize(spark, number(checked, table), os.path.join(out, "numbered"))
    append_rows(rows(numbered), os.path.join(out, table_name), table_name)
    outcomes = outcome_cols(numbered)
    writes.rejected(outcomes).write.parquet(os.path.join(out, "rejected"))
    return outcomes


def insert_grades(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    key = table_key(spark)
    out = out or new_run_folder(spark, "insert_grades")
    checked = writes.check_grade_entries(_calls(spark, t, out, "insert_grade"), t.user_accounts, t.proc_grants,
                                         t.student, t.course)
    return _append_job(spark, out, checked, writes.number_grade_entries,
                       writes.grade_entry_outcomes, lambda n: writes.new_grade_rows(n, key),
                       t.grades, "grades")


def record_attendance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = out or new_run_folder(spark, "record_attendance")
    checked = writes.check_attendance_records(_calls(spark, t, out, "record_attendance"), t.user_accounts,
                                              t.proc_grants, t.student, t.course, t.ta_course, t.enrollment)
    return _append_job(spark, out, checked,
                       writes.number_attendance_records, writes.attendance_outcomes,
                       writes.new_attendance_rows, t.attendance, "attendance")


def submit_role_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = out or new_run_folder(spark, "submit_role_requests")
    checked = writes.check_role_requests(t.portal_requests, t.user_accounts, t.proc_grants)
    return _append_job(spark, out, checked,
                       writes.number_role_requests, writes.role_request_outcomes,
                       writes.new_request_rows, t.role_requests, "role_requests")


def publish_grades(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = out or new_run_folder(spark, "publish_grades")
    calls = _calls(spark, t, out, "set_grade_published")
    outcomes = materialize(spark, writes.publish_grades(calls, t.user_accounts, t.proc_grants, t.grades),
                           os.path.join(out, "outcomes"))
    writes.apply_publications(t.grades, outcomes).write.parquet(os.path.join(out, "grades"))
    writes.rejected(outcomes).write.parquet(os.path.join(out, "rejected"))
    return outcomes


def _decisions(spark: SparkSession, root: str, out: str | None) -> DataFrame:
    t = _t(spark, root)
    out = out or new_run_folder(spark, "role_decisions")
    calls = _calls(spark, t, out, "approve_role_request", "deny_role_request")
    outcomes = materialize(spark, writes.decide_role_requests(
        calls, t.user_accounts, t.proc_grants, t.role_requests),
        os.path.join(out, "outcomes"))
    for name, df in writes.apply_decisions(t.role_requests, t.user_accounts, outcomes).items():
        df.write.parquet(os.path.join(out, name))
    writes.rejected(outcomes).write.parquet(os.path.join(out, "rejected"))
    return outcomes


def approve_role_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return writes.approve_role_requests(_decisions(spark, root, out))


def deny_role_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return writes.deny_role_requests(_decisions(spark, root, out))


def edit_student_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = out or new_run_folder(spark, "edit_student_profiles")
    outcomes = materialize(spark, writes.edit_student_profiles(
        _calls(spark, t, out, "edit_student_profile"), t.user_accounts, t.proc_grants, t.student),
        os.path.join(out, "outcomes"))
    writes.apply_student_edits(t.student, outcomes).write.parquet(os.path.join(out, "student"))
    writes.rejected(outcomes).write.parquet(os.path.join(out, "rejected"))
    return outcomes


def edit_own_profiles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = out or new_run_folder(spark, "edit_own_profiles")
    outcomes = materialize(spark, writes.edit_own_profiles(
        t.portal_requests, t.user_accounts, t.proc_grants), os.path.join(out, "outcomes"))
    tables = writes.apply_own_profile_edits(t.student, t.instructor, t.user_accounts, outcomes)
    for name, df in tables.items():
        df.write.parquet(os.path.join(out, name))
    writes.rejected(outcomes).write.parquet(os.path.join(out, "rejected"))
    return outcomes


def reclassify_students(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = _t(spark, root)
    out = out or new_run_folder(spark, "reclassify_students")
    latest = materialize(spark, writes.reclassify_students(_calls(spark, t, out, "reclassify_student"), t.student),
                         os.path.join(out, "changes"))
    writes.apply_reclassifications(t.student, latest).write.parquet(os.path.join(out, "student"))
    return latest


def load_daily_entries(spark: SparkSession, root: str, live: str | None = None) -> DataFrame:
    """Append the accepted entries of every day that isn't loaded yet to the live tables in ``live``.

    Without a folder, new live tables are started from the exported ones.
    """
    t = _t(spark, root)
    if live is None:
        live = os.path.join(new_run_folder(spark, "load_daily_entries"), "live")
        daily_load.start_live_tables(t, live)
    daily_load.load_days(t, live, table_key(spark))
    return daily_load.live_rows(spark, live)


def update_touched_parts(spark: SparkSession, root: str) -> DataFrame:
    """Apply the last day's changes to keyed tables and show which parts had to be rewritten."""
    t = _t(spark, root)
    out = new_run_folder(spark, "update_touched_parts")
    folder = os.path.join(out, "tables")
    keyed_updates.create_keyed_tables(t, folder)
    rewritten = keyed_updates.apply_changes(spark, t.followup_requests, t.proc_grants, folder,
                                            os.path.join(out, "work"))
    return keyed_updates.part_states(spark, folder, rewritten)


# ---------------------------------------------------------------- whole-log jobs

def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    from custodia.plans import replay
    return replay.rejection_summary(spark, root)


def replay_request_log(spark: SparkSession, root: str) -> DataFrame:
    from custodia.plans import replay
    return replay.replay_request_log(spark, root, table_key(spark))


def governed_extract(spark: SparkSession, root: str, who: int) -> DataFrame:
    """Every table that ``who`` may see, written to a new folder."""
    from custodia.plans import replay
    t = _t(spark, root)
    return replay.governed_extract(spark, root, who, table_key(spark))


def grades_as_seen(spark: SparkSession, root: str) -> DataFrame:
    """For every grade read of a student, the grades that were published at that moment."""
    t = _t(spark, root)
    log = t.portal_requests.where(F.col("operation").isin("view_grades", "set_grade_published"))
    return past_reads.grades_as_seen(log, t.user_accounts, t.proc_grants, t.grades, table_key(spark))


# ---------------------------------------------------------------- review audits

def attendance_without_enrollment(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return integrity.attendance_without_enrollment(t.attendance, t.enrollment)


def stale_ta_assignments(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return integrity.stale_ta_assignments(t.ta_course, t.user_accounts)


def publication_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return integrity.publication_anomalies(_t(spark, root).grades)


def safe_grade_histogram(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return aggregates.safe_grade_histogram(t.grades, table_key(spark))


def access_review(spark: SparkSession, root: str) -> DataFrame:
    """Rights that accounts never used, calls they were refused, and when they were last active."""
    t = _t(spark, root)
    return reviews.access_review(t.user_accounts, t.proc_grants, t.portal_requests, t.login_attempts,
                                 table_key(spark))


def guessed_logins(spark: SparkSession, root: str) -> DataFrame:
    """Logins that follow a burst of failures on the same username, over both logs of attempts."""
    t = _t(spark, root)
    return reviews.guessed_logins(t.login_attempts.unionByName(t.followup_logins), t.user_accounts,
                                  table_key(spark))


def average_inference_audit(spark: SparkSession, root: str) -> DataFrame:
    """Grades that the safe averages of two days give away."""
    return reviews.average_inference_audit(_t(spark, root).grades, table_key(spark))


def disclosure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per student, how many accounts were shown something about it."""
    t = _t(spark, root)
    return disclosures.disclosure_report(t.portal_requests, t.user_accounts, t.proc_grants, t.student,
                                         t.enrollment, t.ta_course, t.grades, t.attendance)


def load_constrained_schema(spark: SparkSession, root: str, load_time: dt.datetime = AS_OF,
                            out: str | None = None) -> DataFrame:
    """Load all record tables; rows that break a constraint go to a quarantine with their dependents."""
    out = out or new_run_folder(spark, "load_constrained_schema")
    return constrained_load.load_constrained(spark, _record_tables(_t(spark, root)), load_time, out)
