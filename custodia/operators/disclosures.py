"""Accounting of disclosures: how many accounts were shown something about each student.

An Admin or Instructor who opens a whole listing sees every student in it.  Such
wide readers are counted per clearance level and never paired with students.

Readers of whole courses aren't either, since a mandatory course has many of
them and most students.  Each reader counts for a student at one course only:
of those they share, the one with the most pairs of readers and students.  So a
reader is known at a course by the busier courses on its own list, and readers
with equal such lists are counted together.  At the busiest course that list is
empty, which leaves one count per clearance level.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions import jsonfields as J
from custodia.operators.joins import bounded_broadcast
from custodia.operators.policy import with_actor
from custodia.operators.reads import student_profiles
from custodia.runtime import materialize, new_run_folder
from custodia.sources.portal_log import commands

STAFF = ["Admin", "Instructor"]
# The lists of busier courses grow with the square of a reader's courses, so
# accounts that read more courses than this are paired with their students.
MAX_LISTED = 100


def _filter(name: str) -> tuple:
    """A filter of a listing: its id (NULL if too long for one), and whether it counts."""
    text = J.string_field(F.col("v"), name)
    return text.try_cast("bigint"), F.coalesce(text.rlike(r"\A[0-9]+\z"), F.lit(False))


def _attendance_scopes(log: DataFrame, users: DataFrame, grants: DataFrame, ta_course: DataFrame) -> DataFrame:
    """Distinct ``reader``, ``clearance``, ``role``, ``one`` (student) and ``course`` of attendance reads.

    NULL in ``one`` or ``course`` means all of them.
    """
    c = with_actor(commands(log, "view_attendance"), users, grants).where(F.col("allowed") & J.is_object(F.col("v")))
    (student, by_student), (course, by_course) = _filter("student_id"), _filter("course_id")
    own = F.col("actor_role") == "Student"
    c = c.select(
        F.col("actor_user_id").alias("reader"), F.col("actor_clearance").alias("clearance"),
        F.col("actor_role").alias("role"),
        F.when(own, F.col("actor_student_id")).when(by_student, student).alias("one"),
        F.when(by_course, course).alias("course"), (own | by_student).alias("by_one"), by_course.alias("by_course"))
    c = c.where("(one is not null or not by_one) and (course is not null or not by_course)").distinct()
    taught = ta_course.select(F.col("ta_user_id").alias("reader"), F.col("course_id").alias("taught")).distinct()
    of_tas = (c.where("role = 'TA'").join(taught, "reader").where("course is null or course = taught")
              .withColumn("course", F.col("taught")))
    columns = ["reader", "clearance", "role", "one", "course"]
    return c.where(F.col("role").isin(*STAFF, "Student")).select(*columns).unionByName(of_tas.select(*columns)).distinct()


def _course_readers(scopes: DataFrame, wide: DataFrame, taken: DataFrame) -> DataFrame:
    """Readers of whole courses: ``reader``, ``clearance``, ``courses`` (busiest first), and ``g`` of ``wide``.

    Accounts that opened the whole attendance listing are counted there.
    """
    busy = (scopes.groupBy("course").agg(F.count("*").alias("readers"))
            .join(taken.groupBy(F.col("course_id").alias("course")).agg(F.count("*").alias("students")), "course")
            .select("course", (-F.col("readers") * F.col("students")).alias("order")))
    return (scopes.join(busy, "course").groupBy("reader")
            .agg(F.max("clearance").alias("clearance"), F.sort_array(F.collect_set(F.struct("order", "course"))).alias("c"))
            .join(wide.select("reader", "g", "a"), "reader", "left").na.fill(0, ["g", "a"]).where("a = 0")
            .select("reader", "clearance", F.col("c.course").alias("courses"), "g"))


def readers_by_course(readers: DataFrame) -> DataFrame:
    """``n`` readers per ``course_id``, list of ``busier`` courses that they read too, ``clearance`` and ``g``."""
    return (readers.select("clearance", "g", "courses", F.posexplode("courses").alias("at", "course_id"))
            .groupBy("course_id", F.slice("courses", 1, F.col("at")).alias("busier"), "clearance", "g")
            .agg(F.count("*").alias("n")))


def _counts_by_course(readers: DataFrame, facts: DataFrame) -> DataFrame:
    """Per student, how many ``readers`` saw one of its courses, and how many of them without ``g``."""
    return (facts.select("student_id", "level", "attended", F.explode("attended").alias("course_id"))
            .join(bounded_broadcast(readers_by_course(readers)), "course_id")
            .where((F.col("level") <= F.col("clearance")) & ~F.arrays_overlap("busier", "attended"))
            .groupBy("student_id").agg(F.sum("n").alias("c"), F.sum(F.col("n") * (1 - F.col("g"))).alias("c_only")))


def _profile_readers(log: DataFrame, users: DataFrame, grants: DataFrame, student: DataFrame, ta_course: DataFrame,
                     enrollment: DataFrame) -> DataFrame:
    shown = (student_profiles(log, users, grants, student, ta_course, enrollment)
             .where(F.col("reject_reason").isNull()).select("seq", "student_id"))
    callers = (log.where(F.col("operation") == "view_student_profile")
               .select("seq", F.col("actor_user_id").alias("reader")).distinct())
    return shown.join(callers, "seq").select("reader", "student_id").distinct()


def disclosure_report(log: DataFrame, users: DataFrame, grants: DataFrame, student: DataFrame,
                      enrollment: DataFrame, ta_course: DataFrame, grades: DataFrame,
                      attendance: DataFrame) -> DataFrame:
    """Per student: the accounts that were shown its profile, grades or attendance.

    ``other_readers`` counts distinct accounts over all three, without those
    linked to the student.  Refused calls and repeated calls add nothing.
    What several steps need is written to the shared folder once.
    """
    spark = log.sparkSession
    folder = new_run_folder(spark, "disclosures")

    def once(df: DataFrame, name: str) -> DataFrame:
        return materialize(spark, df, os.path.join(folder, name))

    of_grades = (with_actor(commands(log, "view_grades"), users, grants).where("allowed")
                 .select(F.col("actor_user_id").alias("reader"), F.col("actor_role").alias("role"),
                         F.col("actor_clearance").alias("clearance"), F.col("actor_student_id").alias("link")).distinct())
    scopes = once(_attendance_scopes(log, users, grants, ta_course), "scopes")
    is_wide = F.col("role").isin(STAFF) & F.col("one").isNull() & F.col("course").isNull()

    # Staff who opened a whole listing, with the listings they opened.
    wide = once(of_grades.where(F.col("role").isin(STAFF)).select("reader", F.lit(1).alias("g"), F.lit(0).alias("a"))
            .unionByName(scopes.where(is_wide).select("reader", F.lit(0).alias("g"), F.lit(1).alias("a")))
            .groupBy("reader").agg(F.max("g").alias("g"), F.max("a").alias("a"))
            .join(users.select(F.col("user_id").alias("reader"), "clearance_level",
                               F.col("student_id").alias("link")), "reader"), "wide")

    has_grades = (grades.groupBy("student_id")
                  .agg(F.lit(1).alias("graded"), F.max(F.col("is_published").cast("int")).alias("published")))
    attended = attendance.groupBy("student_id").agg(F.collect_set("course_id").alias("attended"), F.lit(1).alias("present"))
    facts = once(student.select("student_id", F.col("clearance_level").alias("level"))
                 .join(has_grades, "student_id", "left").join(attended, "student_id", "left")
                 .na.fill(0, ["graded", "published", "present"]), "students")

    # Wide attendance readers by student level: those whose clearance reaches it.
    levels = (facts.select("level").distinct().select("level", F.lit(0).alias("a"), F.lit(0).alias("a_only"))
              .unionByName(wide.select(F.col("clearance_level").alias("level"), "a",
                                       (F.col("a") * (1 - F.col("g"))).alias("a_only")))
              .where("level is not null").groupBy("level").agg(F.sum("a").alias("a"), F.sum("a_only").alias("a_only")))
    reaching = Window.partitionBy(F.lit(0)).orderBy(F.desc("level"))
    levels = levels.select("level", F.sum("a").over(reaching).alias("wide_a"),
                           F.sum("a_only").over(reaching).alias("wide_a_only"))
    total = wide.agg(F.coalesce(F.sum("g"), F.lit(0)).alias("wide_g"))

    narrow = scopes.where(~is_wide)
    taken = facts.select("student_id", "level", F.explode("attended").alias("course_id"))
    of_one = (narrow.where("one is not null").join(facts.where("present = 1"), F.col("one") == F.col("student_id"))
              .where("course is null or array_contains(attended, course)"))
    of_courses = once(_course_readers(narrow.where("one is null"), wide, taken), "course_readers")
    listed = of_courses.where(F.size("courses") <= MAX_LISTED)
    of_many = (of_courses.where(F.size("courses") > MAX_LISTED)
               .select("reader", "clearance", F.explode("courses").alias("course_id")).join(taken, "course_id"))
    narrow_pairs = of_one.select("reader", "student_id", "level", "clearance").unionByName(
        of_many.select("reader", "student_id", "level", "clearance")).where("level <= clearance")
    own_grades = (of_grades.where("role = 'Student'").join(facts.where("published = 1"),
                                                           F.col("link") == F.col("student_id"))
                  .select("reader", "student_id"))
    profiles = _profile_readers(log, users, grants, student, ta_course, enrollment)

    def kind(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.select("reader", "student_id", *[F.lit(int(k == name)).alias(k) for k in ("p", "og", "na")])

    # Course readers linked to a student are paired with it, to take them off its other readers.
    links = users.select(F.col("user_id").alias("reader"), F.col("student_id").alias("own"))
    linked = listed.join(links.where("own is not null"), "reader").withColumnRenamed("own", "student_id")
    pairs = (kind(profiles, "p").unionByName(kind(own_grades, "og")).unionByName(kind(narrow_pairs, "na"))
             .unionByName(kind(linked, "none"))
             .groupBy("reader", "student_id").agg(*[F.max(k).alias(k) for k in ("p", "og", "na")])
             .join(wide.drop("link"), "reader", "left").join(links, "reader", "left")
             .join(listed.select("reader", "clearance", "courses"), "reader", "left")
             .na.fill(0, ["g", "a"]).join(facts, "student_id"))
    sees_all_attendance = (F.col("a") == 1) & (F.col("present") == 1) & F.coalesce(
        F.col("clearance_level") >= F.col("level"), F.lit(False))
    is_counted = ((F.col("g") == 1) & (F.col("graded") == 1)) | sees_all_attendance
    is_own = F.coalesce(F.col("own") == F.col("student_id"), F.lit(False))
    by_course = F.coalesce((F.col("level") <= F.col("clearance")) & F.arrays_overlap("courses", "attended"), F.lit(False))
    singles = pairs.groupBy("student_id").agg(
        F.sum("p").alias("p"), F.sum("og").alias("og"),
        F.count_if((F.col("na") == 1) & ~sees_all_attendance & ~by_course).alias("na"),
        (F.count_if(~is_counted & ~is_own & ~by_course) - F.count_if(~is_counted & is_own & by_course)).alias("others"))
    linked_wide = (wide.join(facts, F.col("link") == F.col("student_id")).where(is_counted)
                   .groupBy("student_id").agg(F.count("*").alias("own_wide")))

    wide_a = F.col("present") * F.coalesce("wide_a", F.lit(0))
    wide_any = F.col("graded") * F.col("wide_g") + F.col("present") * F.when(
        F.col("graded") == 1, F.coalesce("wide_a_only", F.lit(0))).otherwise(F.coalesce("wide_a", F.lit(0)))
    of_course = F.when(F.col("graded") == 1, F.col("c_only")).otherwise(F.col("c"))
    return (facts.join(levels, "level", "left").join(F.broadcast(total)).join(singles, "student_id", "left")
            .join(linked_wide, "student_id", "left").join(_counts_by_course(listed, facts), "student_id", "left")
            .na.fill(0, ["p", "og", "na", "others", "own_wide", "c", "c_only"])
            .select("student_id", F.col("p").cast("bigint").alias("profile_readers"),
                    (F.col("graded") * F.col("wide_g") + F.col("og")).cast("bigint").alias("grade_readers"),
                    (wide_a + F.col("na") + F.col("c")).cast("bigint").alias("attendance_readers"),
                    (wide_any + F.col("others") + of_course - F.col("own_wide")).cast("bigint").alias("other_readers")))
