"""Listings as a person sees them: display labels, text search over shown cells, JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.errors import AccessDenied
from custodia.functions import crypto
from custodia.operators import reads
from custodia.operators.policy import require
from custodia.sources.tables import Tables

def _shown_time(c: str):
    """The stored wall-clock time to the second, whatever the session's time zone."""
    return F.coalesce(F.substring(F.col(c).cast("timestamp_ntz").cast("string"), 1, 19), F.lit("-"))


def grade_cells(grades: DataFrame, key: bytes | str) -> DataFrame:
    """The staff grade listing as displayed: every cell as text."""
    grades = crypto.decode_by_dictionary(grades, "grade_enc", "__grade",
                                         crypto.decrypt_decimal, key)
    g = F.col("__grade")
    return grades.select(
        "grade_id",
        F.col("grade_id").cast("string").alias("__id_text"),
        F.col("student_id").cast("string").alias("student_id"),
        F.col("course_id").cast("string").alias("course_id"),
        F.coalesce(g.cast("string"), F.lit("")).alias("grade_text"),
        F.when(F.col("is_published"), F.lit("Yes")).otherwise(F.lit("No")).alias("published"),
        _shown_time("date_entered").alias("entered"),
        _shown_time("published_date").alias("published_at"),
    )


def search_rows(grades: DataFrame, users: DataFrame, grants: DataFrame, who: int, q: str,
                key: bytes | str) -> DataFrame:
    """Grade rows whose shown cells contain ``q``, ignoring case; an empty ``q`` keeps all.

    The cells are joined with newlines, as a browser's row text would be, and
    compared lower-cased; ``q`` is not trimmed.
    """
    require(users, grants, who, "view_grades", roles=["Admin", "Instructor"])
    cells = grade_cells(grades, key)
    shown = ["__id_text", "student_id", "course_id", "grade_text", "published", "entered",
             "published_at"]
    if q:
        row_text = F.lower(F.concat_ws("\n", *[F.col(c) for c in shown]))
        cells = cells.where(F.instr(row_text, F.lower(F.lit(q))) > 0)
    return cells.drop("__id_text")


def _matching(listing: str, rows: DataFrame, cells: list, q: str) -> DataFrame:
    """Rows of one listing of which a shown cell contains ``q``, ignoring case."""
    shown = rows.select(F.lit(listing).alias("listing"), F.col(rows.columns[0]).cast("long").alias("row_id"),
                        F.array(*[c.cast("string") for c in cells]).alias("cells"))
    return shown.where(F.exists("cells", lambda c: F.contains(F.lower(c), F.lower(F.lit(q)))))


def search_listings(t: Tables, who: int, attendance: str = "", users: str = "", courses: str = "") -> DataFrame:
    """Rows of the attendance, user and course listings that contain the text given for each.

    Only rows that ``who`` may read are searched; a listing that refuses
    ``who`` adds none.  An empty text keeps all rows of its listing.
    """
    u, g = t.user_accounts, t.proc_grants
    dash = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("-"))
    listings = (
        ("attendance", attendance, lambda: reads.attendance_staff(t.attendance, t.student, u, g, who), [
            F.col("attendance_id"), F.col("student_id"), F.col("course_id"),
            F.when(F.col("status"), "Present").otherwise("Absent"), _shown_time("date_recorded"),
            dash("recorded_by_user_id")]),
        ("users", users, lambda: reads.list_users(u, g, who), [
            F.col("user_id"), F.coalesce("role", F.lit("")), F.coalesce(F.col("clearance_level").cast("string"), F.lit("")),
            dash("student_id"), dash("instructor_id")]),
        ("courses", courses, lambda: reads.public_courses(t.course, u, g, who), [
            F.col("course_id"), F.col("course_name"), F.coalesce("public_info", F.lit(""))]),
    )
    out = t.spark.createDataFrame([], "listing string, row_id long, cells array<string>")
    for name, q, read, cells in listings:
        try:
            rows = read()
        except AccessDenied:
            continue
        out = out.unionByName(_matching(name, rows, cells, q))
    return out


def label_rows(attendance: DataFrame) -> DataFrame:
    """Attendance with display labels for status, day and recorder."""
    present = F.col("status") == F.lit(True)
    return attendance.select(
        "attendance_id",
        F.when(present, F.lit("Present")).otherwise(F.lit("Absent")).alias("status_label"),
        F.col("date_recorded").cast("timestamp_ntz").cast("date").cast("string").alias("day"),
        F.coalesce(F.col("recorded_by_user_id").cast("string"), F.lit("-")).alias("recorder"),
        F.when(present, F.lit("Yes")).otherwise(F.lit("No")).alias("yes_no"),
    )


def course_json(course: DataFrame) -> DataFrame:
    """One JSON object per course of the public listing, NULL values kept as null."""
    obj = F.to_json(F.struct("course_id", "course_name", "public_info"),
                    {"ignoreNullFields": "false"})
    return course.select("course_id", obj.alias("json"))


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write the ``json`` column as JSON lines (one object per line)."""
    df.select("json").write.mode("errorifexists").text(folder)
