"""Governed reads: listings under role scope, own-record scope and clearance.

Single-principal reads resolve the principal first (one keyed lookup) and
raise :class:`AccessDenied` before any fact table is scanned.  They then build
one lazy plan: scan, plaintext filters (pushed into the Parquet scan),
semi-joins for scope, decryption of the kept rows only, and a final sort.

Clearance hides rows silently: a student above the reader's level looks the
same as a student who does not exist.

The ``*_visibility`` and ``published_transcripts`` operators answer the same
questions for every principal at once, as joins instead of a loop over users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.errors import AccessDenied
from custodia.functions import crypto
from custodia.functions import jsonfields as J
from custodia.operators.joins import bounded_broadcast
from custodia.operators.policy import Principal, require, with_actor
from custodia.schemas import ROLES
from custodia.sources.portal_log import commands

ATTENDANCE_COLUMNS = ["attendance_id", "student_id", "course_id", "status", "date_recorded",
                      "recorded_by_user_id"]
GRADE_COLUMNS = ["grade_id", "student_id", "course_id", "grade", "is_published",
                 "date_entered", "published_date"]
CONTEXT_COLUMNS = ["user_id", "role", "clearance_level", "student_id", "instructor_id"]


# No id is larger, so a longer number given as a filter matches no row.
MAX_ID = 2 ** 63 - 1


def digits_filter(value: str | None) -> int | None:
    """A filter given as text counts only when it is all ASCII digits."""
    if value is None or not value or not (value.isascii() and value.isdigit()):
        return None
    return int(value)


def cleared_students(student: DataFrame, clearance: int | None) -> DataFrame:
    """Ids of students that exist with a non-NULL level at most ``clearance``."""
    if clearance is None:
        return student.select("student_id").where(F.lit(False))
    return (student.where(F.col("clearance_level").isNotNull()
                          & (F.col("clearance_level") <= F.lit(clearance)))
            .select("student_id"))


# ---------------------------------------------------------------- accounts

def user_context(log: DataFrame, users: DataFrame) -> DataFrame:
    """Identity context of every account that appears as an actor in the log."""
    actors = (log.select(F.col("actor_user_id").alias("user_id"))
              .where(F.col("user_id").isNotNull()).distinct())
    return users.join(actors, "user_id", "left_semi").select(*CONTEXT_COLUMNS)


def list_users(users: DataFrame, grants: DataFrame, who: int) -> DataFrame:
    """Every account's identity context, by user id; credentials never leave."""
    require(users, grants, who, "list_users")
    return users.select(*CONTEXT_COLUMNS).orderBy("user_id")


def pending_requests(role_requests: DataFrame, users: DataFrame, grants: DataFrame,
                     who: int) -> DataFrame:
    """Open role upgrade requests, newest first (ties: higher request id first)."""
    require(users, grants, who, "list_pending_requests")
    return (role_requests.where(F.col("status") == "Pending")
            .orderBy(F.desc("request_date"), F.desc("request_id")))


def account_profiles(log: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """Answer logged 'view my profile' calls with the caller's own account profile."""
    c = with_actor(commands(log, "view_my_profile"), users, grants)
    prof = users.select(F.col("user_id").alias("actor_user_id"),
                        F.col("full_name").alias("p_full_name"),
                        F.col("email").alias("p_email"))
    c = c.join(prof, "actor_user_id", "left")
    ok = F.col("allowed")
    return c.select(
        "seq",
        F.when(~ok, F.lit("ROLE_DENIED")).alias("reject_reason"),
        F.when(ok, F.col("actor_user_id")).alias("user_id"),
        F.when(ok, F.col("actor_role")).alias("role"),
        F.when(ok, F.col("actor_clearance")).alias("clearance_level"),
        F.when(ok, F.col("p_full_name")).alias("full_name"),
        F.when(ok, F.col("p_email")).alias("email"),
    )


def unified_profiles(users: DataFrame, student: DataFrame) -> DataFrame:
    """The one profile each account's own page shows, with the source chosen by role.

    Students see their linked student row when its level is at most the
    account's; Admins and TAs their account's name and email; Instructors and
    Guests no profile fields.  Guests show clearance 1.
    """
    st = student.select(
        "student_id",
        F.col("full_name").alias("s_full_name"), F.col("email").alias("s_email"),
        F.col("dob").alias("s_dob"), F.col("department").alias("s_department"),
        F.col("clearance_level").alias("s_clearance"),
    ).where(F.col("student_id").isNotNull()).dropDuplicates(["student_id"])
    u = users.where(F.col("role").isin(ROLES)).join(st, "student_id", "left")
    role = F.col("role")
    shows_student = ((role == "Student") & F.col("s_clearance").isNotNull()
                     & (F.col("s_clearance") <= F.col("clearance_level")))
    own = role.isin("Admin", "TA")
    return u.select(
        "user_id", "role",
        F.when(role == "Guest", F.lit(1)).otherwise(F.col("clearance_level"))
        .alias("clearance_level"),
        "student_id", "instructor_id",
        F.when(shows_student, F.col("s_full_name")).when(own, F.col("full_name"))
        .alias("full_name"),
        F.when(shows_student, F.col("s_email")).when(own, F.col("email")).alias("email"),
        F.when(shows_student, F.col("s_dob")).alias("dob"),
        F.when(shows_student, F.col("s_department")).alias("department"),
    )


# ---------------------------------------------------------------- courses

def public_courses(course: DataFrame, users: DataFrame, grants: DataFrame,
                   who: int) -> DataFrame:
    """The public course catalogue; descriptions and instructors are withheld."""
    require(users, grants, who, "view_public_courses")
    return course.select("course_id", "course_name", "public_info").orderBy("course_id")


# ---------------------------------------------------------------- grades

def decrypted_grades(grades: DataFrame, key: bytes | str) -> DataFrame:
    """Grade rows with the value decrypted to decimal(5,2); ciphertext columns dropped."""
    g = crypto.decode_by_dictionary(grades, "grade_enc", "grade", crypto.decrypt_decimal, key)
    return g.select(*GRADE_COLUMNS)


def grades_staff(grades: DataFrame, users: DataFrame, grants: DataFrame, who: int,
                 key: bytes | str) -> DataFrame:
    """All grades, decrypted, newest id first, for Admin and Instructor readers."""
    require(users, grants, who, "view_grades", roles=["Admin", "Instructor"])
    return decrypted_grades(grades, key).orderBy(F.desc("grade_id"))


def grades_student(grades: DataFrame, users: DataFrame, grants: DataFrame, who: int,
                   key: bytes | str) -> DataFrame:
    """A student's own published grades, decrypted, newest id first."""
    p = require(users, grants, who, "view_grades", roles=["Student"])
    if p.student_id is None:
        raise AccessDenied("NOT_LINKED", f"account {who} has no student link")
    own = grades.where((F.col("student_id") == F.lit(p.student_id))
                       & (F.col("is_published") == F.lit(True)))
    return decrypted_grades(own, key).orderBy(F.desc("grade_id"))


def published_transcripts(grades: DataFrame, users: DataFrame, course: DataFrame,
                          key: bytes | str) -> DataFrame:
    """For every linked Student account at once, the published grades it may see."""
    linked = (users.where((F.col("role") == "Student") & F.col("student_id").isNotNull())
              .select("student_id").distinct())
    names = course.select("course_id", "course_name").dropDuplicates(["course_id"])
    g = crypto.decode_by_dictionary(grades.where(F.col("is_published") == F.lit(True)),
                                    "grade_enc", "grade", crypto.decrypt_decimal, key)
    g = g.join(linked, "student_id", "left_semi").join(names, "course_id", "left")
    return g.select("grade_id", "student_id", "course_id", "course_name", "grade",
                    "published_date")


# ---------------------------------------------------------------- attendance

def _filtered_attendance(attendance: DataFrame, student_id: int | None,
                         course_id: int | None) -> DataFrame:
    a = attendance
    if max(student_id or 0, course_id or 0) > MAX_ID:
        return a.where(F.lit(False))
    if student_id is not None:
        a = a.where(F.col("student_id") == F.lit(student_id))
    if course_id is not None:
        a = a.where(F.col("course_id") == F.lit(course_id))
    return a


def _visible_attendance(a: DataFrame, student: DataFrame, p: Principal) -> DataFrame:
    return (a.join(cleared_students(student, p.clearance_level), "student_id", "left_semi")
            .select(*ATTENDANCE_COLUMNS).orderBy(F.desc("attendance_id")))


def attendance_staff(attendance: DataFrame, student: DataFrame, users: DataFrame,
                     grants: DataFrame, who: int, student_id: str | None = None,
                     course_id: str | None = None) -> DataFrame:
    """Attendance for Admin and Instructor readers, under the reader's clearance."""
    p = require(users, grants, who, "view_attendance", roles=["Admin", "Instructor"])
    a = _filtered_attendance(attendance, digits_filter(student_id), digits_filter(course_id))
    return _visible_attendance(a, student, p)


def ta_courses(ta_course: DataFrame, ta_user_id: int) -> DataFrame:
    """Distinct courses assigned to one TA."""
    return (ta_course.where(F.col("ta_user_id") == F.lit(ta_user_id))
            .select("course_id").where(F.col("course_id").isNotNull()).distinct())


def attendance_ta(attendance: DataFrame, student: DataFrame, ta_course: DataFrame,
                  users: DataFrame, grants: DataFrame, who: int,
                  student_id: str | None = None, course_id: str | None = None) -> DataFrame:
    """Attendance in a TA's assigned courses, under the TA's clearance; other courses hide."""
    p = require(users, grants, who, "view_attendance", roles=["TA"])
    a = _filtered_attendance(attendance, digits_filter(student_id), digits_filter(course_id))
    a = a.join(ta_courses(ta_course, p.user_id), "course_id", "left_semi")
    return _visible_attendance(a, student, p)


def attendance_student(attendance: DataFrame, student: DataFrame, users: DataFrame,
                       grants: DataFrame, who: int, course_id: str | None = None) -> DataFrame:
    """A student's own attendance; any requested student id is replaced by the linked one."""
    p = require(users, grants, who, "view_attendance", roles=["Student"])
    if p.student_id is None:
        raise AccessDenied("NOT_LINKED", f"account {who} has no student link")
    a = _filtered_attendance(attendance, p.student_id, digits_filter(course_id))
    return _visible_attendance(a, student, p)


def attendance_visibility(attendance: DataFrame, student: DataFrame, ta_course: DataFrame,
                          users: DataFrame) -> DataFrame:
    """For every TA account at once: the (ta_user_id, attendance_id) pairs it may see.

    Attendance first meets the student table (dropping rows of missing or
    unlevelled students), then the distinct assignments of TA accounts on
    course_id.  A mandatory course with many rows and several TAs is a hot
    key on that join; adaptive execution splits it.
    """
    tas = users.where(F.col("role") == "TA").select(
        F.col("user_id").alias("ta_user_id"), F.col("clearance_level").alias("ta_clearance"))
    assign = (ta_course.select("ta_user_id", "course_id").dropDuplicates()
              .join(tas, "ta_user_id"))
    st = student.where(F.col("clearance_level").isNotNull()).select(
        "student_id", F.col("clearance_level").alias("st_clearance"))
    a = attendance.select("attendance_id", "student_id", "course_id").join(st, "student_id")
    return (a.join(assign, "course_id")
            .where(F.col("st_clearance") <= F.col("ta_clearance"))
            .select("ta_user_id", "attendance_id"))


def profile_visibility(users: DataFrame, ta_course: DataFrame, enrollment: DataFrame,
                       student: DataFrame) -> DataFrame:
    """For every TA account at once: the distinct students whose profile it may open.

    A TA and a student often share several courses.  Both sides carry the list
    of their courses, and a pair counts only at the smallest one they share, so
    every pair comes up once and none has to be held to find repeats.
    """
    tas = (users.where(F.col("role") == "TA").groupBy(F.col("user_id").alias("ta_user_id"))
           .agg(F.max("clearance_level").alias("ta_clearance")))
    assign = (ta_course.groupBy("ta_user_id").agg(F.collect_set("course_id").alias("taught")).join(tas, "ta_user_id")
              .withColumn("course_id", F.explode("taught")))
    st = student.groupBy("student_id").agg(F.min("clearance_level").alias("st_clearance"))
    enrolled = (enrollment.groupBy("student_id").agg(F.collect_set("course_id").alias("attended"))
                .join(st, "student_id").withColumn("course_id", F.explode("attended")))
    return (enrolled.join(bounded_broadcast(assign), "course_id")
            .where((F.col("st_clearance") <= F.col("ta_clearance"))
                   & (F.col("course_id") == F.array_min(F.array_intersect("attended", "taught"))))
            .select("ta_user_id", "student_id"))


# ---------------------------------------------------------------- student profiles

def readable_profiles(student: DataFrame, users: DataFrame, grants: DataFrame, ta_course: DataFrame,
                      enrollment: DataFrame, who: int) -> DataFrame:
    """Every student profile that ``who`` may open, without phones and encrypted columns.

    A Student sees the linked student only, a TA the students enrolled in an
    assigned course; nobody sees students above their own clearance.
    """
    p = require(users, grants, who, "view_student_profile", roles=["Admin", "Instructor", "TA", "Student"])
    if p.role == "Student" and p.student_id is None:
        raise AccessDenied("NOT_LINKED", f"account {who} has no student link")
    st = student.select("student_id", "full_name", "email", "dob", "department", "clearance_level")
    if p.role == "Student":
        st = st.where(F.col("student_id") == F.lit(p.student_id))
    elif p.role == "TA":
        taught = enrollment.join(ta_courses(ta_course, p.user_id), "course_id", "left_semi").select("student_id")
        st = st.join(taught, "student_id", "left_semi")
    return st.join(cleared_students(student, p.clearance_level), "student_id", "left_semi")


def student_profiles(log: DataFrame, users: DataFrame, grants: DataFrame, student: DataFrame,
                     ta_course: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Answer logged student profile lookups with a profile or the reason for refusal.

    Checks, first failing: ROLE_DENIED; BAD_INPUT (body not an object, or a
    student_id that is present and not a JSON integer); NOT_LINKED (a Student
    without a link); STUDENT_ID_REQUIRED (a TA without an id);
    NOT_IN_TA_COURSES (the student is enrolled in none of the TA's courses).
    A Student's target is always its own linked id.  Accepted lookups whose
    target is missing or above the reader's level give no row at all.
    The TA scope check joins each (TA, target) pair to the target's
    enrollments and then to the TA's assignments, never building the full
    TA-by-student table.
    """
    c = with_actor(commands(log, "view_student_profile"), users, grants)
    v = F.col("v")
    body_id = J.int_field(v, "student_id")
    bad = ~J.is_object(v) | (J.present(v, "student_id") & body_id.isNull())
    role = F.col("actor_role")
    c = c.withColumn("target",
                     F.when(role == "Student", F.col("actor_student_id")).otherwise(body_id))
    pairs = (c.where(role == "TA").select("actor_user_id", "target")
             .where(F.col("target").isNotNull()).distinct())
    in_scope = (pairs.join(enrollment.select(F.col("student_id").alias("target"), "course_id"), "target")
                .join(ta_course.select(F.col("ta_user_id").alias("actor_user_id"), "course_id"),
                      ["actor_user_id", "course_id"], "left_semi")
                .select("actor_user_id", "target").distinct()
                .withColumn("in_scope", F.lit(True)))
    c = c.join(in_scope, ["actor_user_id", "target"], "left")
    reason = (F.when(~F.col("allowed"), F.lit("ROLE_DENIED"))
              .when(bad, F.lit("BAD_INPUT"))
              .when((role == "Student") & F.col("actor_student_id").isNull(), F.lit("NOT_LINKED"))
              .when((role == "TA") & body_id.isNull(), F.lit("STUDENT_ID_REQUIRED"))
              .when((role == "TA") & ~F.coalesce(F.col("in_scope"), F.lit(False)),
                    F.lit("NOT_IN_TA_COURSES")))
    c = c.withColumn("reject_reason", reason)
    prof = student.select(
        F.col("student_id").alias("target"), "full_name", "email", "dob", "department",
        F.col("clearance_level").alias("p_clearance"),
    ).where(F.col("target").isNotNull()).dropDuplicates(["target"])
    c = c.join(prof, "target", "left")
    shown = (F.col("reject_reason").isNull() & F.col("p_clearance").isNotNull()
             & (F.col("p_clearance") <= F.col("actor_clearance")))
    out = c.where(F.col("reject_reason").isNotNull() | shown)
    rej = F.col("reject_reason").isNotNull()
    return out.select(
        "seq", "reject_reason",
        F.when(~rej, F.col("target")).alias("student_id"),
        F.when(~rej, F.col("full_name")).alias("full_name"),
        F.when(~rej, F.col("email")).alias("email"),
        F.when(~rej, F.col("dob")).alias("dob"),
        F.when(~rej, F.col("department")).alias("department"),
        F.when(~rej, F.col("p_clearance")).alias("clearance_level"),
    )
