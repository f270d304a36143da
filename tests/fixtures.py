"""A small records database built in code, with the ids, links, levels and grades of a seed.

Names, emails, phones and credentials are made up for the tests.  Encrypted
columns are produced with the library's own cell encryption under TEST_KEY,
an invented key.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions import crypto
from custodia.schemas import SCHEMAS

TEST_KEY = bytes(range(32))  # made up for the tests
OTHER_KEY = bytes(range(100, 132))  # a second invented key, standing for an older one

T0 = dt.datetime(2025, 9, 1, 8, 0, 0)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# (role, operation) pairs of the grant table used by the scenarios.
GRANTS = [
    ("Admin", op) for op in [
        "approve_role_request", "authenticate", "deny_role_request", "edit_my_profile",
        "edit_student_profile", "get_user_context", "insert_grade", "list_pending_requests",
        "list_users", "record_attendance", "request_role", "set_grade_published",
        "view_attendance", "view_grades", "view_my_profile", "view_public_courses",
        "view_student_profile"]
] + [("Guest", op) for op in ["authenticate", "get_user_context", "view_public_courses"]] + [
    ("Instructor", op) for op in [
        "authenticate", "edit_my_profile", "get_user_context", "insert_grade",
        "record_attendance", "set_grade_published", "view_attendance", "view_grades",
        "view_public_courses", "view_student_profile"]
] + [
    ("Student", op) for op in [
        "authenticate", "edit_my_profile", "edit_student_profile", "get_user_context",
        "request_role", "view_attendance", "view_grades", "view_public_courses",
        "view_student_profile"]
] + [
    ("TA", op) for op in [
        "authenticate", "edit_my_profile", "get_user_context", "record_attendance",
        "request_role", "view_attendance", "view_my_profile", "view_public_courses",
        "view_student_profile"]
]


class Seed:
    """The seed tables as DataFrames; ``calls(...)`` builds a request log."""

    def __init__(self, spark: SparkSession, key: bytes = TEST_KEY):
        self.spark = spark
        self.key = key

        def enc(c):
            return crypto.encrypt(F.col(c), key)

        def df(name, rows, plain_schema=None, select=None):
            if plain_schema is None:
                return spark.createDataFrame(rows, SCHEMAS[name])
            d = spark.createDataFrame(rows, plain_schema)
            return d.select(*select)

        self.instructor = df("instructor", [
            (i, f"Instructor Name {i}", f"inst{i}@uni.test", 3) for i in range(1, 5)])
        depts = ["CS", "CS", "IS", "CS", "IS"]
        self.student = df("student", [
            (i, f"Student Name {i}", f"stud{i}@uni.test", f"555-010{i}",
             dt.date(2003, 1, i), depts[i - 1], 2) for i in range(1, 6)],
            "student_id long, full_name string, email string, phone string, dob date, "
            "department string, clearance_level int",
            ["student_id", enc("student_id").alias("student_id_enc"), "full_name", "email",
             enc("phone").alias("phone_enc"), "dob", "department", "clearance_level"])
        self.course = df("course", [
            (i, f"Course {i}", f"About course {i}", f"Public notes {i}", i) for i in range(1, 5)])
        pairs = [(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (1, 2), (4, 2), (2, 3), (5, 3), (3, 4)]
        self.enrollment = df("enrollment", [
            (n + 1, s, c, ts(n)) for n, (s, c) in enumerate(pairs)])
        accounts = [
            (1, "admin.one", "pw-admin", "Admin", 5, None, None),
            (2, "inst.one", "pw-inst", "Instructor", 3, None, 1),
            (3, "ta.one", "pw-ta", "TA", 2, None, None),
            (4, "stud.one", "pw-s1", "Student", 2, 1, None),
            (5, "stud.two", "pw-s2", "Student", 2, 2, None),
            (6, "stud.three", "pw-s3", "Student", 2, 3, None),
            (7, "stud.four", "pw-s4", "Student", 2, 4, None),
            (8, "stud.five", "pw-s5", "Student", 2, 5, None),
            (9, "guest", "", "Guest", 1, None, None),
        ]
        self.user_accounts = df("user_accounts", accounts,
                                "user_id long, u string, p string, role string, "
                                "clearance_level int, student_id long, instructor_id long",
                                ["user_id", enc("u").alias("username_enc"),
                                 enc("p").alias("password_enc"), "role", "clearance_level",
                                 "student_id", "instructor_id",
                                 F.lit(None).cast("string").alias("full_name"),
                                 F.lit(None).cast("string").alias("email")])
        self.ta_course = df("ta_course", [(1, 3, 1, ts(0)), (2, 3, 2, ts(0))])
        grades = [(1, 1, 1, "88.50", True), (2, 1, 2, "91.00", False),
                  (3, 2, 1, "75.00", True), (4, 3, 1, "83.00", True)]
        self.grades = df("grades", [(g, s, c, v, p, ts(10 + g), ts(20) if p else None)
                                    for g, s, c, v, p in grades],
                         "grade_id long, student_id long, course_id long, grade string, "
                         "is_published boolean, date_entered timestamp_ntz, "
                         "published_date timestamp_ntz",
                         ["grade_id", enc("student_id").alias("student_id_enc"), "student_id",
                          "course_id", enc("grade").alias("grade_enc"), "is_published",
                          "date_entered", "published_date"])
        self.attendance = df("attendance", [
            (1, 1, 1, True, ts(30), 3), (2, 2, 1, False, ts(30), 3), (3, 3, 1, True, ts(30), 3)])
        self.role_requests = df("role_requests", [])
        self.proc_grants = spark.createDataFrame(GRANTS, SCHEMAS["proc_grants"])

    def calls(self, rows: list[tuple]) -> DataFrame:
        """A request log from (seq, actor, operation, body) rows; dict bodies become JSON."""
        out = []
        for seq, actor, op, body in rows:
            text = json.dumps(body) if isinstance(body, (dict, list)) else body
            out.append((seq, ts(100 + seq), ts(100 + seq), actor, op, text))
        return self.spark.createDataFrame(out, SCHEMAS["portal_requests"])

    def with_table(self, name: str, df: DataFrame) -> "Seed":
        setattr(self, name, df)
        return self
