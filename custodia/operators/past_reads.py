"""What readers saw at the time: reads of the log against tables that have changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions import crypto
from custodia.operators.joins import bounded_broadcast
from custodia.operators.policy import with_actor
from custodia.operators.writes import publish_grades
from custodia.sources.portal_log import commands

# Events order by time, at equal times stored changes before calls, and calls by seq.
STORED, CALL = 0, 1


def _moment(time: str, kind: int, seq: str | None = None):
    return F.struct(F.col(time).alias("time"), F.lit(kind).alias("kind"),
                    (F.col(seq) if seq else F.lit(0).cast("long")).alias("seq"))


def student_grade_reads(log: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """Allowed grade reads of linked students: seq, student_id and the ``moment`` of the call."""
    calls = with_actor(commands(log, "view_grades"), users, grants)
    return (calls.where(F.col("allowed") & (F.col("actor_role") == "Student") & F.col("actor_student_id").isNotNull())
            .select("seq", F.col("actor_student_id").alias("student_id"), _moment("stamp", CALL, "seq").alias("moment")))


def shown_grades(log: DataFrame, users: DataFrame, grants: DataFrame, grades: DataFrame) -> DataFrame:
    """The spans in which each grade was published: the grade's columns, ``since`` and ``until``.

    A grade is published by the date it is stored with and by accepted calls,
    which may also withdraw it.  Calls from before its entry don't count.
    """
    stored = grades.where("is_published").withColumn("at", F.coalesce("published_date", "date_entered")).select(
        *grades.columns, _moment("at", STORED).alias("since"), F.lit(True).alias("publish"))
    accepted = publish_grades(log, users, grants, grades).where(F.col("reject_reason").isNull()).select(
        "seq", "grade_id", "publish")
    times = commands(log, "set_grade_published").select("seq", "stamp")
    called = (grades.join(accepted, "grade_id").join(times, "seq").where(F.col("stamp") >= F.col("date_entered"))
              .select(*grades.columns, _moment("stamp", CALL, "seq").alias("since"), "publish"))
    # Few grades have more than one change, so each is ordered among its own only.
    until = F.lead("since").over(Window.partitionBy("grade_id").orderBy("since"))
    return stored.unionByName(called).withColumn("until", until).where("publish").drop("publish")


def grades_as_seen(log: DataFrame, users: DataFrame, grants: DataFrame, grades: DataFrame,
                   key: bytes | str) -> DataFrame:
    """One row per student's grade read and grade that it showed, as of the moment of the call.

    Columns: seq, grade_id, course_id, the decrypted grade, and ``published_at``,
    when it was last published before the read.  Only grades of students who
    read theirs are looked at.
    """
    reads = student_grade_reads(log, users, grants)
    own = grades.join(bounded_broadcast(reads.select("student_id").distinct()), "student_id", "left_semi")
    shown = crypto.decode_by_dictionary(
        shown_grades(log, users, grants, own), "grade_enc", "grade", crypto.decrypt_decimal, key)
    in_span = (F.col("since") < F.col("moment")) & (F.col("until").isNull() | (F.col("moment") < F.col("until")))
    return (reads.join(shown, "student_id").where(in_span)
            .select("seq", "grade_id", "course_id", "grade", F.col("since.time").alias("published_at")))
