"""Governed writes over a log of calls: each call is checked, then applied in bulk.

Every writer takes the distinct-seq calls of its operation(s) from the portal
log and returns one outcome row per call with ``reject_reason``: the first
failing check, in the order the single-call procedure applies them, or NULL
when the call is accepted.  Checks are left joins to the current tables (never
to rows the same batch writes), so roles, levels and links are those before
the batch.  A table given as a history (:mod:`custodia.operators.history`) is
read as of each call's seq instead.  Accepted calls are then applied:

* appends get dense new ids in call order (:mod:`custodia.operators.ids`);
* keyed updates keep, per key, the accepted call with the highest seq
  (``final``), found by a partial ``max(seq)`` aggregate joined back on the
  unique (key, seq) pair, so a hot key never gathers in one task;
* approvals and denials compete: per request the lowest-seq deciding call wins.

Checks read the log once for the calls and once per lookup table for its keys,
so pass a log that holds little else and is written, not computed.
Each function returns plain DataFrames; :mod:`custodia.plans.jobs` writes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions import crypto
from custodia.functions import jsonfields as J
from custodia.functions import text as T
from custodia.operators.history import bounds, left_lookup
from custodia.operators.ids import assign_dense_ids, max_id
from custodia.operators.joins import bounded_broadcast
from custodia.operators.policy import with_actor
from custodia.schemas import ROLES
from custodia.sources.portal_log import commands


def reason_chain(*checks: tuple[Column, str]) -> Column:
    """The code of the first check whose condition is true, else NULL."""
    out = None
    for cond, code in checks:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out


def _asked(table: DataFrame, calls: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of a lookup table whose keys occur in the calls.

    A batch asks about few keys of a large table.  Only their rows are then
    shuffled and freed of duplicates.
    """
    return table.join(calls.select(*keys).distinct(), keys, "left_semi")


def _flag(df: DataFrame, cols: list[str], name: str, calls: DataFrame) -> DataFrame:
    """Distinct keys that the calls ask about, with ``name`` = true: a left join never multiplies."""
    return (_asked(df.select(*cols, *bounds(df)), calls, cols).dropDuplicates()
            .withColumn(name, F.lit(True)))


def _known(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def _last_per_key(outcomes: DataFrame, keys: list[str], accepted: Column) -> DataFrame:
    """Add ``final``: true for the accepted row with the highest seq per key."""
    last = (outcomes.where(accepted).groupBy(*keys).agg(F.max("seq").alias("seq"))
            .withColumn("final", F.lit(True)))
    return (outcomes.join(last, keys + ["seq"], "left")
            .withColumn("final", _known("final")))


def number_accepted(checked: DataFrame, id_col: str, base: int, first_by: str | None = None) -> DataFrame:
    """Give accepted calls (NULL ``reject_reason``) ids base+1, base+2, ... in seq order.

    With ``first_by``, ids follow that column first.  Rejected calls get a NULL id.  ``checked`` is read several times (count,
    quantiles, numbering), so pass a materialized frame.
    """
    ok = F.col("reject_reason").isNull()
    acc = checked.where(ok)
    rest = checked.where(~ok).withColumn(id_col, F.lit(None).cast("bigint"))
    return assign_dense_ids(acc, "seq", id_col, base, first_by=first_by).unionByName(rest)


def rejected(outcomes: DataFrame) -> DataFrame:
    """The rejected calls of a batch, with their reason."""
    return outcomes.where(F.col("reject_reason").isNotNull())


# ---------------------------------------------------------------- grade entry

def check_grade_entries(log: DataFrame, users: DataFrame, grants: DataFrame,
                        student: DataFrame, course: DataFrame) -> DataFrame:
    """Checks of grade entry calls, without ids.

    ROLE_DENIED, BAD_INPUT, STUDENT_NOT_FOUND (no row or NULL level),
    COURSE_NOT_FOUND, CLEARANCE_TOO_LOW (writer's level below the student's).
    Enrollment and repeated grades are not checked.
    """
    calls = (commands(log, "insert_grade")
             .withColumn("student_id", J.int_field(F.col("v"), "student_id"))
             .withColumn("course_id", J.int_field(F.col("v"), "course_id"))
             .withColumn("grade", J.decimal_field(F.col("v"), "grade", 5, 2)))
    c = with_actor(calls, users, grants)
    st = student.select("student_id", F.col("clearance_level").alias("student_clearance"),
                        *bounds(student))
    st = _asked(st, calls, ["student_id"]).dropDuplicates(["student_id", *bounds(student)])
    c = (left_lookup(c, st, ["student_id"])
         .join(_flag(course, ["course_id"], "course_known", calls), "course_id", "left"))
    bad = (~J.is_object(F.col("v")) | F.col("student_id").isNull()
           | F.col("course_id").isNull() | F.col("grade").isNull())
    reason = reason_chain(
        (~F.col("allowed"), "ROLE_DENIED"),
        (bad, "BAD_INPUT"),
        (F.col("student_clearance").isNull(), "STUDENT_NOT_FOUND"),
        (~_known("course_known"), "COURSE_NOT_FOUND"),
        (F.col("actor_clearance").isNull()
         | (F.col("actor_clearance") < F.col("student_clearance")), "CLEARANCE_TOO_LOW"),
    )
    return c.select("seq", "actor_user_id", "student_id", "course_id", "grade",
                    reason.alias("reject_reason"), "stamp")


def number_grade_entries(checked: DataFrame, grades: DataFrame) -> DataFrame:
    """Accepted grade entries get grade_id = largest existing id + rank of seq."""
    return number_accepted(checked, "grade_id", max_id(grades, "grade_id"))


def grade_entry_outcomes(numbered: DataFrame) -> DataFrame:
    return numbered.select("seq", "actor_user_id", "student_id", "course_id", "grade",
                           "reject_reason", "grade_id")


def new_grade_rows(numbered: DataFrame, key: bytes | str, *kept: str) -> DataFrame:
    """Unpublished grade rows of the accepted entries, student id copy and value encrypted.

    Columns of ``numbered`` named in ``kept`` follow those of the table.
    """
    return numbered.where(F.col("reject_reason").isNull()).select(
        "grade_id",
        crypto.encrypt(F.col("student_id"), key).alias("student_id_enc"),
        "student_id", "course_id",
        crypto.encrypt(F.col("grade"), key).alias("grade_enc"),
        F.lit(False).alias("is_published"),
        F.col("stamp").alias("date_entered"),
        F.lit(None).cast("timestamp_ntz").alias("published_date"),
        *kept,
    )


# ---------------------------------------------------------------- publishing

def publish_grades(log: DataFrame, users: DataFrame, grants: DataFrame,
                   grades: DataFrame) -> DataFrame:
    """Publish or unpublish grades; per grade the accepted call with the highest seq wins.

    Publishing stamps ``published_date`` with the call's time, even when the
    grade is already published; unpublishing clears it.
    """
    calls = (commands(log, "set_grade_published")
             .withColumn("grade_id", J.int_field(F.col("v"), "grade_id"))
             .withColumn("publish", J.bool_field(F.col("v"), "publish")))
    c = left_lookup(with_actor(calls, users, grants), _flag(grades, ["grade_id"], "grade_known", calls), ["grade_id"])
    bad = ~J.is_object(F.col("v")) | F.col("grade_id").isNull() | F.col("publish").isNull()
    reason = reason_chain(
        (~F.col("allowed"), "ROLE_DENIED"),
        (bad, "BAD_INPUT"),
        (~_known("grade_known"), "GRADE_NOT_FOUND"),
    )
    c = c.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    c = c.withColumn("published_date",
                     F.when(ok & F.col("publish"), F.col("stamp"))
                     .otherwise(F.lit(None).cast("timestamp_ntz")))
    c = _last_per_key(c, ["grade_id"], ok)
    return c.select("seq", "grade_id", "publish", "reject_reason", "published_date", "final")


def apply_publications(grades: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The grades table after the final publish calls; other grades keep their values."""
    finals = outcomes.where("final").select(
        "grade_id", F.col("publish").alias("__pub"), F.col("published_date").alias("__pdate"),
        F.lit(True).alias("__hit"))
    g = grades.join(bounded_broadcast(finals), "grade_id", "left")
    new_grades = g.select(
        *[F.when(_known("__hit"), F.col("__pub")).otherwise(F.col("is_published"))
          .alias("is_published") if n == "is_published" else
          F.when(_known("__hit"), F.col("__pdate")).otherwise(F.col("published_date"))
          .alias("published_date") if n == "published_date" else F.col(n)
          for n in grades.columns])
    return new_grades


# ---------------------------------------------------------------- attendance

def check_attendance_records(log: DataFrame, users: DataFrame, grants: DataFrame,
                             student: DataFrame, course: DataFrame, ta_course: DataFrame,
                             enrollment: DataFrame) -> DataFrame:
    """Checks of attendance calls, without ids.

    ROLE_DENIED, BAD_INPUT, STUDENT_NOT_FOUND, COURSE_NOT_FOUND,
    TA_NOT_ASSIGNED (TAs only), NOT_ENROLLED.  Repeated records are allowed.
    """
    calls = (commands(log, "record_attendance")
             .withColumn("student_id", J.int_field(F.col("v"), "student_id"))
             .withColumn("course_id", J.int_field(F.col("v"), "course_id"))
             .withColumn("status", J.bool_field(F.col("v"), "status")))
    c = with_actor(calls, users, grants)
    assigned = ta_course.select(F.col("ta_user_id").alias("actor_user_id"), "course_id")
    c = (c.join(_flag(student, ["student_id"], "student_known", calls), "student_id", "left")
         .join(_flag(course, ["course_id"], "course_known", calls), "course_id", "left")
         .join(_flag(assigned, ["actor_user_id", "course_id"], "assigned", calls),
               ["actor_user_id", "course_id"], "left")
         .join(_flag(enrollment, ["student_id", "course_id"], "enrolled", calls),
               ["student_id", "course_id"], "left"))
    bad = (~J.is_object(F.col("v")) | F.col("student_id").isNull()
           | F.col("course_id").isNull() | F.col("status").isNull())
    reason = reason_chain(
        (~F.col("allowed"), "ROLE_DENIED"),
        (bad, "BAD_INPUT"),
        (~_known("student_known"), "STUDENT_NOT_FOUND"),
        (~_known("course_known"), "COURSE_NOT_FOUND"),
        ((F.col("actor_role") == "TA") & ~_known("assigned"), "TA_NOT_ASSIGNED"),
        (~_known("enrolled"), "NOT_ENROLLED"),
    )
    return c.select("seq", "actor_user_id", "student_id", "course_id", "status",
                    reason.alias("reject_reason"), "stamp")


def number_attendance_records(checked: DataFrame, attendance: DataFrame) -> DataFrame:
    """Accepted attendance calls get attendance_id = largest existing id + rank of seq."""
    return number_accepted(checked, "attendance_id", max_id(attendance, "attendance_id"))


def attendance_outcomes(numbered: DataFrame) -> DataFrame:
    return numbered.select("seq", "actor_user_id", "student_id", "course_id", "status",
                           "reject_reason", "attendance_id")


def new_attendance_rows(numbered: DataFrame, *kept: str) -> DataFrame:
    """Attendance rows of the accepted calls, recorded by the calling account, and the columns ``kept``."""
    return numbered.where(F.col("reject_reason").isNull()).select(
        "attendance_id", "student_id", "course_id", "status",
        F.col("stamp").alias("date_recorded"),
        F.col("actor_user_id").alias("recorded_by_user_id"),
        *kept,
    )


# ---------------------------------------------------------------- role requests

def check_role_requests(log: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """Checks of role upgrade requests, without ids.

    ROLE_DENIED (also for any role but Student and TA), BAD_INPUT,
    INVALID_ROLE (a Student may ask for TA, Instructor or Admin; a TA for
    Instructor or Admin), REASON_TOO_SHORT (under 5 characters after trimming).
    """
    c = with_actor(commands(log, "request_role"), users, grants)
    rr = J.string_field(F.col("v"), "requested_role")
    rs = J.string_field(F.col("v"), "reason")
    c = (c.withColumn("requested_role", T.trim(rr))
         .withColumn("__reason_t", T.trim(rs)))
    role = F.col("actor_role")
    move_ok = (((role == "Student") & F.col("requested_role").isin("TA", "Instructor", "Admin"))
               | ((role == "TA") & F.col("requested_role").isin("Instructor", "Admin")))
    bad = ~J.is_object(F.col("v")) | rr.isNull() | rs.isNull()
    reason = reason_chain(
        (~F.col("allowed") | ~role.isin("Student", "TA"), "ROLE_DENIED"),
        (bad, "BAD_INPUT"),
        (~move_ok, "INVALID_ROLE"),
        (F.length(F.col("__reason_t")) < 5, "REASON_TOO_SHORT"),
    )
    return c.select(
        "seq", F.col("actor_user_id").alias("user_id"), F.col("actor_role").alias("current_role"),
        "requested_role", T.cut(F.col("__reason_t"), 255).alias("reason"),
        reason.alias("reject_reason"), "stamp")


def number_role_requests(checked: DataFrame, role_requests: DataFrame) -> DataFrame:
    """Accepted requests get request_id = largest existing id + rank of seq."""
    return number_accepted(checked, "request_id", max_id(role_requests, "request_id"))


def role_request_outcomes(numbered: DataFrame) -> DataFrame:
    return numbered.select("seq", "user_id", "current_role", "requested_role", "reason",
                           "reject_reason", "request_id")


def new_request_rows(numbered: DataFrame, *kept: str) -> DataFrame:
    """Pending role_requests rows of the accepted requests, and the columns ``kept``."""
    return numbered.where(F.col("reject_reason").isNull()).select(
        "request_id", "user_id", "current_role", "requested_role", "reason",
        F.lit("Pending").alias("status"), F.col("stamp").alias("request_date"), *kept)


def decide_role_requests(log: DataFrame, users: DataFrame, grants: DataFrame,
                         role_requests: DataFrame) -> DataFrame:
    """Approvals and denials, taken together in seq order because they compete.

    A call *decides* a request when its actor is allowed, its id is an integer,
    the request was Pending before the batch and, for an approval, the
    requested role is one of the five roles.  Per request the lowest-seq
    deciding call wins; every later call on it gets REQUEST_NOT_PENDING.
    Outcomes carry ``operation``; an approval's ``final`` marks the
    highest-seq accepted approval per user, whose role stands.
    """
    calls = (commands(log, "approve_role_request", "deny_role_request")
             .withColumn("request_id", J.int_field(F.col("v"), "request_id")))
    c = with_actor(calls, users, grants)
    req = role_requests.select(
        "request_id", F.col("user_id").alias("req_user_id"), "requested_role",
        F.col("status").alias("status_before"), F.lit(True).alias("req_known"),
        *bounds(role_requests))
    req = _asked(req, calls, ["request_id"]).dropDuplicates(["request_id"])
    c = left_lookup(c, req, ["request_id"])
    is_approve = F.col("operation") == "approve_role_request"
    pending = _known("req_known") & (F.col("status_before") == "Pending")
    valid_role = F.coalesce(F.col("requested_role").isin(ROLES), F.lit(False))
    deciding = (F.col("allowed") & F.col("request_id").isNotNull() & pending
                & (~is_approve | valid_role))
    c = c.withColumn("__deciding", F.coalesce(deciding, F.lit(False)))
    winners = (c.where("__deciding").groupBy("request_id")
               .agg(F.min("seq").alias("__winner_seq")))
    c = c.join(winners, "request_id", "left")
    reason = reason_chain(
        (~F.col("allowed"), "ROLE_DENIED"),
        (F.col("request_id").isNull(), "BAD_INPUT"),
        (~pending | (F.col("__winner_seq") < F.col("seq")), "REQUEST_NOT_PENDING"),
        (is_approve & ~valid_role, "INVALID_ROLE"),
    )
    c = c.withColumn("reject_reason", reason)
    accepted_approval = is_approve & F.col("reject_reason").isNull()
    c = (c.withColumn("user_id", F.when(accepted_approval, F.col("req_user_id")))
         .withColumn("new_role", F.when(accepted_approval, F.col("requested_role"))))
    c = _last_per_key(c, ["user_id"], accepted_approval)
    return c.select("seq", "operation", "request_id", "user_id", "new_role",
                    "reject_reason", "final")


def apply_decisions(role_requests: DataFrame, users: DataFrame,
                    outcomes: DataFrame) -> dict[str, DataFrame]:
    """New role_requests (Approved / Denied) and user_accounts (roles of final approvals)."""
    decided = outcomes.where(F.col("reject_reason").isNull()).select(
        "request_id",
        F.when(F.col("operation") == "approve_role_request", F.lit("Approved"))
        .otherwise(F.lit("Denied")).alias("__new_status"))
    new_requests = role_requests.join(bounded_broadcast(decided), "request_id", "left").select(
        *[F.coalesce(F.col("__new_status"), F.col("status")).alias("status")
          if n == "status" else F.col(n) for n in role_requests.columns])
    promoted = outcomes.where("final").select("user_id", F.col("new_role").alias("__new_role"))
    new_users = users.join(bounded_broadcast(promoted), "user_id", "left").select(
        *[F.when(F.col("__new_role").isNotNull(), F.col("__new_role")).otherwise(F.col("role"))
          .alias("role") if n == "role" else F.col(n) for n in users.columns])
    return {"role_requests": new_requests, "user_accounts": new_users}


def approve_role_requests(outcomes: DataFrame) -> DataFrame:
    """Outcome rows of the approval calls of a :func:`decide_role_requests` pass."""
    return outcomes.where(F.col("operation") == "approve_role_request").select(
        "seq", "request_id", "user_id", "new_role", "reject_reason", "final")


def deny_role_requests(outcomes: DataFrame) -> DataFrame:
    """Outcome rows of the denial calls of a :func:`decide_role_requests` pass."""
    return outcomes.where(F.col("operation") == "deny_role_request").select(
        "seq", "request_id", "reject_reason")


# ---------------------------------------------------------------- profile edits

def _overwrite(table: DataFrame, key: str, changes: DataFrame, fields: list[str]) -> DataFrame:
    """Keyed update: rows whose key is in ``changes`` take its ``fields`` (NULLs included)."""
    ch = changes.select(F.col("__key").alias(key), *[F.col(f).alias(f"__new_{f}") for f in fields],
                        F.lit(True).alias("__hit"))
    j = table.join(bounded_broadcast(ch), key, "left")
    return j.select(*[
        F.when(_known("__hit"), F.col(f"__new_{n}")).otherwise(F.col(n)).alias(n)
        if n in fields else F.col(n) for n in table.columns])


def edit_student_profiles(log: DataFrame, users: DataFrame, grants: DataFrame,
                          student: DataFrame) -> DataFrame:
    """Edits of student name, email and department; the accepted edit with the highest seq wins.

    ROLE_DENIED, BAD_INPUT (id not an integer, a text missing, not a string or
    blank), NOT_OWN_PROFILE (a Student editing another record or unlinked),
    STUDENT_NOT_FOUND.  Texts are trimmed and cut to 100 characters.
    """
    v = F.col("v")
    calls = commands(log, "edit_student_profile").withColumn("student_id", J.int_field(v, "student_id"))
    c = with_actor(calls, users, grants)
    for f in ("full_name", "email", "department"):
        c = c.withColumn(f, T.cut(T.trim(J.string_field(v, f)), 100))
    c = c.join(_flag(student, ["student_id"], "student_known", calls), "student_id", "left")
    bad = ~J.is_object(v) | F.col("student_id").isNull()
    for f in ("full_name", "email", "department"):
        bad = bad | F.col(f).isNull() | (F.col(f) == "")
    reason = reason_chain(
        (~F.col("allowed"), "ROLE_DENIED"),
        (bad, "BAD_INPUT"),
        ((F.col("actor_role") == "Student")
         & (F.col("actor_student_id").isNull()
            | (F.col("actor_student_id") != F.col("student_id"))), "NOT_OWN_PROFILE"),
        (~_known("student_known"), "STUDENT_NOT_FOUND"),
    )
    c = c.withColumn("reject_reason", reason)
    c = _last_per_key(c, ["student_id"], F.col("reject_reason").isNull())
    return c.select("seq", "student_id", "full_name", "email", "department",
                    "reject_reason", "final")


def apply_student_edits(student: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The student table after the final edits; dob, level and encrypted cells unchanged."""
    changes = outcomes.where("final").withColumn("__key", F.col("student_id"))
    return _overwrite(student, "student_id", changes, ["full_name", "email", "department"])


def edit_own_profiles(log: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """'My profile' edits: a Student edits its student row, an Instructor its
    instructor row, an Admin or TA its own account; the highest accepted seq
    per target wins and overwrites the fields, NULL dob and department included.

    ROLE_DENIED; BAD_INPUT (name or email missing, not a string or blank; dob
    present and not a valid YYYY-MM-DD string; department present and not a
    string); NOT_LINKED (Student or Instructor without its link).
    """
    c = with_actor(commands(log, "edit_my_profile"), users, grants)
    v = F.col("v")
    name = T.cut(T.trim(J.string_field(v, "full_name")), 100)
    email = T.cut(T.trim(J.string_field(v, "email")), 100)
    dob_text = J.string_field(v, "dob")
    dob = F.when(dob_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.try_to_date(dob_text, "yyyy-MM-dd"))
    dept = T.cut(T.trim(J.string_field(v, "department")), 100)
    c = (c.withColumn("full_name", name).withColumn("email", email)
         .withColumn("dob", dob).withColumn("department", F.when(dept != "", dept)))
    bad = (~J.is_object(v)
           | F.col("full_name").isNull() | (F.col("full_name") == "")
           | F.col("email").isNull() | (F.col("email") == "")
           | (J.present(v, "dob") & F.col("dob").isNull())
           | (J.present(v, "department") & ~J.typed_ok(v, "department", "str")))
    role = F.col("actor_role")
    target_table = (F.when(role == "Student", F.lit("student"))
                    .when(role == "Instructor", F.lit("instructor"))
                    .when(role.isin("Admin", "TA"), F.lit("user_accounts")))
    target_id = (F.when(role == "Student", F.col("actor_student_id"))
                 .when(role == "Instructor", F.col("actor_instructor_id"))
                 .when(role.isin("Admin", "TA"), F.col("actor_user_id")))
    reason = reason_chain(
        (~F.col("allowed"), "ROLE_DENIED"),
        (bad, "BAD_INPUT"),
        (role.isin("Student", "Instructor") & target_id.isNull(), "NOT_LINKED"),
    )
    is_student = role == "Student"
    c = (c.withColumn("reject_reason", reason)
         .withColumn("target_table", F.when(F.col("allowed"), target_table))
         .withColumn("target_id", F.when(F.col("allowed"), target_id))
         .withColumn("dob", F.when(is_student, F.col("dob")))
         .withColumn("department", F.when(is_student, F.col("department"))))
    c = _last_per_key(c, ["target_table", "target_id"], F.col("reject_reason").isNull())
    return c.select("seq", "target_table", "target_id", "full_name", "email", "dob",
                    "department", "reject_reason", "final")


def apply_own_profile_edits(student: DataFrame, instructor: DataFrame, users: DataFrame,
                            outcomes: DataFrame) -> dict[str, DataFrame]:
    """New student, instructor and user_accounts tables; edits of missing rows change nothing."""
    finals = outcomes.where("final").withColumn("__key", F.col("target_id"))
    tables = {
        "student": _overwrite(student, "student_id",
                              finals.where(F.col("target_table") == "student"),
                              ["full_name", "email", "dob", "department"]),
        "instructor": _overwrite(instructor, "instructor_id",
                                 finals.where(F.col("target_table") == "instructor"),
                                 ["full_name", "email"]),
        "user_accounts": _overwrite(users, "user_id",
                                    finals.where(F.col("target_table") == "user_accounts"),
                                    ["full_name", "email"]),
    }
    return tables


def apply_profile_edits(student: DataFrame, instructor: DataFrame, users: DataFrame,
                        edits: DataFrame, own: DataFrame) -> dict[str, DataFrame]:
    """The same three tables after both kinds of edits of one log.

    Both kinds set a student's name, email and department, so the later one
    stands; only 'my profile' edits set the birth date.
    """
    fields = ["full_name", "email", "department"]
    tables = apply_own_profile_edits(student, instructor, users, own)
    both = edits.where("final").select("seq", F.col("student_id").alias("__key"), *fields).unionByName(
        own.where(F.col("final") & (F.col("target_table") == "student"))
        .select("seq", F.col("target_id").alias("__key"), *fields))
    latest = both.groupBy("__key").agg(F.max_by(F.struct(*fields), "seq").alias("last"))
    tables["student"] = _overwrite(tables["student"], "student_id",
                                   latest.select("__key", "last.*"), fields)
    return tables


# ---------------------------------------------------------------- reclassification

def check_reclassifications(log: DataFrame, student: DataFrame) -> DataFrame:
    """Owner-issued clearance changes, each with the reason it is ignored, if any.

    These are statements of the database owner: no role check, actor ignored.
    BAD_INPUT when either field is not a JSON integer (or the level does not
    fit an int); STUDENT_NOT_FOUND when no student row has the id.
    """
    v = F.col("v")
    calls = (commands(log, "reclassify_student").withColumn("student_id", J.int_field(v, "student_id"))
             .withColumn("clearance_level", J.int_field(v, "clearance_level").try_cast("int")))
    c = calls.join(_flag(student, ["student_id"], "known", calls), "student_id", "left")
    reason = reason_chain(
        (F.col("student_id").isNull() | F.col("clearance_level").isNull(), "BAD_INPUT"),
        (~_known("known"), "STUDENT_NOT_FOUND"),
    )
    return c.select("seq", "student_id", "clearance_level", reason.alias("reject_reason"))


def reclassify_students(log: DataFrame, student: DataFrame) -> DataFrame:
    """Per student, the level of its valid clearance change with the highest seq."""
    c = check_reclassifications(log, student).where(F.col("reject_reason").isNull())
    return c.groupBy("student_id").agg(
        F.max_by("clearance_level", "seq").alias("clearance_level"),
        F.max("seq").alias("last_seq"))


def apply_reclassifications(student: DataFrame, latest: DataFrame) -> DataFrame:
    """The student table with the new levels."""
    changes = latest.withColumn("__key", F.col("student_id"))
    return _overwrite(student, "student_id", changes, ["clearance_level"])
