"""Aggregates that withhold small groups, and dashboard totals.

Averages are computed from exact integer sums: a grade of decimal(5,2) is
summed in hundredths, and the mean is truncated toward zero to 6 decimal
places with integer division, so results do not depend on floating point or
on how partial sums are combined.  Every aggregate is a plain ``groupBy``, so
Spark combines partial results map-side before the shuffle and a hot course
(a mandatory course taken by most students) costs no more than any other.

Suppression counts rows, not students: it is a group-size threshold, not an
anonymity guarantee.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions import crypto

MIN_GROUP_ROWS = 3


def _mean6(sum_hundredths: str, n: str) -> Column:
    """sum / n truncated toward zero to 6 places, as decimal(9,6); NULL when n is 0."""
    # (sum * 10^4) div n truncates toward zero; dividing by 10^6 is exact in decimal.
    m = F.expr(f"cast({sum_hundredths} as decimal(38,0)) * 10000 div nullif({n}, 0)")
    return (m.cast("decimal(38,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(9,6)")


def _grade_parts(grades: DataFrame, key: bytes | str) -> DataFrame:
    g = crypto.decode_by_dictionary(grades.select("course_id", "student_id", "grade_enc"),
                                    "grade_enc", "__grade", crypto.decrypt_decimal, key)
    return g.select(
        "course_id", "student_id",
        (F.col("__grade") * 100).cast("bigint").alias("__hundredths"),
        F.col("__grade").isNotNull().cast("bigint").alias("__has"))


def _distinct_cells(grades: DataFrame, key: bytes | str, by: str) -> DataFrame:
    """Per group and distinct grade cell: the decrypted ``__grade`` and the number of ``__rows``.

    Equal grades have equal cells, so a group has few of them, however many rows it has.
    """
    return (grades.groupBy(by, "grade_enc").agg(F.count(F.lit(1)).alias("__rows"))
            .withColumn("__grade", crypto.decrypt_decimal(F.col("grade_enc"), key)))


def grade_group_stats(grades: DataFrame, key: bytes | str, by: str = "course_id") -> DataFrame:
    """Per group: rows, sum of grades in hundredths, and non-NULL grades."""
    hundredths = (F.col("__grade") * 100).cast("bigint")
    return _distinct_cells(grades, key, by).groupBy(by).agg(
        F.sum("__rows").alias("records_count"),
        F.sum(hundredths * F.col("__rows")).alias("__sum"),
        F.sum(F.when(F.col("__grade").isNotNull(), F.col("__rows")).otherwise(0)).alias("__n"))


def safe_avg_grades(grades: DataFrame, key: bytes | str,
                    min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Average decrypted grade and row count per course, for courses with >= ``min_rows`` rows."""
    s = grade_group_stats(grades, key).where(F.col("records_count") >= min_rows)
    return s.select("course_id", _mean6("__sum", "__n").alias("avg_grade"), "records_count")


def suppressed_courses(grades: DataFrame, min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Courses whose average is withheld: fewer than ``min_rows`` grade rows."""
    return (grades.groupBy("course_id").agg(F.count(F.lit(1)).alias("records_count"))
            .where(F.col("records_count") < min_rows))


def safe_avg_by_department(grades: DataFrame, student: DataFrame, key: bytes | str,
                           min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Average decrypted grade per student department, suppressing small departments.

    Grades are first reduced to one row per student (partial sums), so the
    join to ``student`` moves one row per student instead of one per grade.
    Grades of missing students drop; a NULL department is its own group.
    """
    per_student = _grade_parts(grades, key).groupBy("student_id").agg(
        F.count(F.lit(1)).alias("__rows"), F.sum("__hundredths").alias("__s"),
        F.sum("__has").alias("__h"))
    dept = student.select("student_id", "department").where(F.col("student_id").isNotNull())
    s = (per_student.join(dept, "student_id")
         .groupBy("department").agg(F.sum("__rows").alias("records_count"),
                                    F.sum("__s").alias("__sum"), F.sum("__h").alias("__n"))
         .where(F.col("records_count") >= min_rows))
    return s.select("department", _mean6("__sum", "__n").alias("avg_grade"), "records_count")


def safe_attendance_rate(attendance: DataFrame, min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Share of present records per course, for courses with >= ``min_rows`` rows."""
    s = attendance.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("records_count"),
        F.sum(F.when(F.col("status") == F.lit(True), 1).otherwise(0)).cast("bigint")
        .alias("present_count"))
    return (s.where(F.col("records_count") >= min_rows)
            .withColumn("present_rate",
                        F.col("present_count").cast("double") / F.col("records_count")))


def dashboard_counts(users: DataFrame, role_requests: DataFrame, grades: DataFrame) -> DataFrame:
    """One row: accounts, pending role requests, grade rows.

    The three tables are projected to indicator columns and unioned, so one
    global aggregate (with map-side partial counts) produces the single row.
    """
    z = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    parts = (users.select(one.alias("u"), z.alias("p"), z.alias("g"))
             .unionByName(role_requests.select(
                 z.alias("u"),
                 F.when(F.col("status") == "Pending", one).otherwise(z).alias("p"),
                 z.alias("g")))
             .unionByName(grades.select(z.alias("u"), z.alias("p"), one.alias("g"))))
    return parts.agg(
        F.coalesce(F.sum("u"), z).alias("users"),
        F.coalesce(F.sum("p"), z).alias("pending_requests"),
        F.coalesce(F.sum("g"), z).alias("grades"))


def approx_distinct_attendees(attendance: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct students per course, from a HyperLogLog sketch of 2 ** ``sketch_bits`` cells.

    With 14 bits the standard error is below 1%, and the sketch keeps small
    sets exactly.
    """
    return attendance.groupBy("course_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("student_id", F.lit(sketch_bits))).cast("double").alias("approx_students"))


def approx_grade_quantiles(grades: DataFrame, key: bytes | str, accuracy: int = 10_000,
                           min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Approximate median and 90th percentile of decrypted grades per unsuppressed course.

    ``percentile_approx`` returns values taken from the data, with rank error
    at most n / ``accuracy``; the default is far inside 1% of n.
    """
    g = crypto.decode_by_dictionary(grades.select("course_id", "grade_enc"), "grade_enc",
                                    "__grade", crypto.decrypt_decimal, key)
    g = g.select("course_id", F.col("__grade").cast("double").alias("grade"))
    s = g.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("records_count"),
        F.count("grade").alias("__n"),
        F.percentile_approx("grade", [0.5, 0.9], accuracy).alias("__q"))
    return (s.where((F.col("records_count") >= min_rows) & (F.col("__n") > 0))
            .select("course_id", "records_count",
                    F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")))


def safe_grade_histogram(grades: DataFrame, key: bytes | str, band: int = 10,
                         min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Decrypted grades per course in bands of ``band`` points, withholding small bands.

    ``band_start`` is the grade rounded down to a multiple of ``band``; NULL
    and unreadable grades are left out.  A (course, band) cell with fewer
    than ``min_rows`` rows is not shown, so no single grade can be read off
    the histogram.
    """
    cells = (_distinct_cells(grades, key, "course_id").where(F.col("__grade").isNotNull())
             .withColumn("band_start", (F.floor(F.col("__grade") / band) * band).cast("int"))
             .groupBy("course_id", "band_start").agg(F.sum("__rows").alias("records_count")))
    return cells.where(F.col("records_count") >= min_rows)
