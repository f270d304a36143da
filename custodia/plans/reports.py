"""Scheduled reports: governed reads that run as a representative account.

Each report names the role it is for and runs as the account of that role with
the lowest id.  Callers that act for a signed-in person use
:mod:`custodia.plans.jobs` instead, which take the account as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.operators.policy import first_account
from custodia.plans import jobs
from custodia.sources.tables import Tables


def _first(spark: SparkSession, root: str, role: str, linked: str | None = None) -> int | None:
    return first_account(Tables(spark, root).user_accounts, role, linked)


def list_users(spark: SparkSession, root: str) -> DataFrame:
    """All accounts, for an Admin."""
    return jobs.list_users(spark, root, _first(spark, root, "Admin"))


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """Open role requests, for an Admin."""
    return jobs.pending_requests(spark, root, _first(spark, root, "Admin"))


def grades_staff(spark: SparkSession, root: str) -> DataFrame:
    """All grades, for an Instructor."""
    return jobs.grades_staff(spark, root, _first(spark, root, "Instructor"))


def grades_student(spark: SparkSession, root: str) -> DataFrame:
    """The published grades of one linked Student."""
    return jobs.grades_student(spark, root, _first(spark, root, "Student", "student_id"))


def attendance_staff(spark: SparkSession, root: str) -> DataFrame:
    """Attendance, for an Instructor."""
    return jobs.attendance_staff(spark, root, _first(spark, root, "Instructor"))


def attendance_ta(spark: SparkSession, root: str) -> DataFrame:
    """Attendance in the courses of one TA."""
    return jobs.attendance_ta(spark, root, _first(spark, root, "TA"))


def attendance_student(spark: SparkSession, root: str) -> DataFrame:
    """The attendance of one linked Student."""
    return jobs.attendance_student(spark, root, _first(spark, root, "Student", "student_id"))


def public_courses(spark: SparkSession, root: str) -> DataFrame:
    """The public catalogue, for a Guest."""
    return jobs.public_courses(spark, root, _first(spark, root, "Guest"))


def search_rows(spark: SparkSession, root: str) -> DataFrame:
    """Grades shown with a date in March 2026, for an Admin."""
    return jobs.search_rows(spark, root, _first(spark, root, "Admin"), "2026-03")


def search_listings(spark: SparkSession, root: str) -> DataFrame:
    """Absences, instructors' accounts and seminars, for an Admin."""
    return jobs.search_listings(spark, root, _first(spark, root, "Admin"), "ABSENT", "instructor", "SEMINAR")


def readable_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The student profiles that one Instructor may open."""
    return jobs.readable_profiles(spark, root, _first(spark, root, "Instructor"))


def governed_extract(spark: SparkSession, root: str) -> DataFrame:
    """All that one TA may see, as a folder of tables."""
    return jobs.governed_extract(spark, root, _first(spark, root, "TA"))
