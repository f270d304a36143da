"""Security reviews against results worked out call by call, and the load under all constraints."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custodia.errors import AccessDenied
from custodia.functions import crypto
from custodia.operators import disclosures, reads, reviews
from custodia.operators.constrained_load import load_constrained
from custodia.operators.disclosures import disclosure_report
from custodia.schemas import RECORD_TABLES, SCHEMAS
from tests.fixtures import OTHER_KEY, TEST_KEY, Seed, ts


@pytest.fixture(scope="module")
def seed(spark):
    return Seed(spark)


def attempts(spark, rows):
    """Login attempts from (id, time, username, password); made up for the tests."""
    return spark.createDataFrame([(i, at, None, u, p) for i, at, u, p in rows], SCHEMAS["login_attempts"])


def test_access_review(spark, seed):
    log = seed.calls([(1, 3, "record_attendance", {}), (2, 3, "view_grades", None), (3, 3, "no_such_call", None),
                      (4, 9, "view_public_courses", None), (5, None, "list_users", None)])
    tries = attempts(spark, [(1, ts(1), "ta.one", "pw-ta"), (2, ts(2), "ta.one", "wrong"), (3, ts(0), "ta.one", "pw-ta")])
    got = {r.user_id: r for r in reviews.access_review(
        seed.user_accounts, seed.proc_grants, log.union(log), tries, TEST_KEY).collect()}
    assert len(got) == seed.user_accounts.count()
    ta, guest, admin = got[3], got[9], got[1]
    assert ta.unused == ["edit_my_profile", "get_user_context", "request_role", "view_attendance",
                         "view_my_profile", "view_public_courses", "view_student_profile"]
    assert (ta.refused_calls, ta.last_call_at, ta.last_login_at) == (2, ts(103), ts(1))
    assert guest.unused == ["authenticate", "get_user_context"]
    assert (admin.refused_calls, admin.last_call_at, admin.last_login_at) == (0, None, None)
    assert "authenticate" in admin.unused


def test_guessed_logins_match_a_count_per_login(spark, seed):
    r = random.Random(7)
    right = {"stud.one": "pw-s1", "stud.two": "pw-s2"}
    rows = []
    for i in range(400):
        name = r.choice(list(right))
        at = ts(0) + dt.timedelta(seconds=r.randrange(0, 12_000, 30))
        rows.append((i, at, f" {name} " if i % 3 else name, right[name] if i % 7 == 0 else "guess"))
    expected = set()
    for i, at, name, password in rows:
        before = [t for _, t, n, p in rows if n.strip() == name.strip() and p == "guess"
                  and dt.timedelta(0) < at - t <= dt.timedelta(minutes=10)]
        if password != "guess" and len(before) >= 5:
            expected.add((i, at, len(before), min(before)))
    tries = attempts(spark, rows)
    got = reviews.guessed_logins(tries.union(tries), seed.user_accounts, TEST_KEY).collect()
    assert len(expected) > 10
    assert len(got) == len(expected)
    assert {(g.attempt_id, g.attempted_at, g.failures, g.first_failure_at) for g in got} == expected
    assert {(g.user_id, g.role) for g in got} == {(4, "Student"), (5, "Student")}


def test_grades_that_two_averages_give_away(spark):
    day = dt.timedelta(days=1)
    plain = [(1, 1, 1, "80", ts(0)), (2, 2, 1, "81", ts(0)), (3, 3, 1, None, ts(0)),  # three rows: shown from now on
             (4, 4, 1, "90.25", ts(0) + day),                                         # the only new row: exposed
             (5, 5, 1, "70", ts(0) + 2 * day), (6, 1, 1, "71", ts(0) + 2 * day),       # two rows hide each other
             (7, 2, 1, None, ts(0) + 3 * day),                                        # no grade to learn
             (8, 1, 2, "60", ts(0)), (9, 2, 2, "61", ts(0) + day)]                     # a course that is still withheld
    grades = spark.createDataFrame(
        plain, "grade_id long, student_id long, course_id long, g string, date_entered timestamp_ntz").withColumn(
        "grade_enc", crypto.encrypt("g", TEST_KEY)).drop("g")
    got = reviews.average_inference_audit(grades, TEST_KEY).collect()
    assert [tuple(r) for r in got] == [(4, 1, 4, (ts(0) + day).date(), 3, Decimal("90.25"))]
    assert reviews.average_inference_audit(grades, OTHER_KEY).count() == 0


def shown_students(seed, who, operation, body) -> set:
    """The students of the rows that one logged read shows, by the reads of a single account."""
    s, u, g = seed, seed.user_accounts, seed.proc_grants
    role = u.where(F.col("user_id") == who).first().role
    try:
        if operation == "view_grades":
            read = reads.grades_student if role == "Student" else reads.grades_staff
            rows = read(s.grades, u, g, who, TEST_KEY)
        elif operation == "view_student_profile":
            rows = reads.student_profiles(s.calls([(1, who, operation, body)]), u, g, s.student, s.ta_course,
                                          s.enrollment).where("reject_reason is null")
        elif not isinstance(body, dict):
            return set()
        else:
            student, course = (v if isinstance(v, str) else None for v in (body.get("student_id"), body.get("course_id")))
            if role == "Student":
                rows = reads.attendance_student(s.attendance, s.student, u, g, who, course)
            elif role == "TA":
                rows = reads.attendance_ta(s.attendance, s.student, s.ta_course, u, g, who, student, course)
            else:
                rows = reads.attendance_staff(s.attendance, s.student, u, g, who, student, course)
    except AccessDenied:
        return set()
    return {r.student_id for r in rows.collect()}


def test_disclosures_match_the_reads_of_every_call(spark):
    seed = Seed(spark)
    level = F.when(F.col("student_id") == 5, F.lit(4)).when(F.col("student_id") == 3, F.lit(None)).otherwise(F.lit(2))
    seed.student = seed.student.withColumn("clearance_level", level.cast("int"))
    # Student 1 became an Instructor and kept the link; its account reads whole listings.
    promoted = seed.user_accounts.where("user_id = 2").withColumn("user_id", F.lit(10).cast("long")).withColumn(
        "student_id", F.lit(1).cast("long")).withColumn("clearance_level", F.lit(5))
    seed.user_accounts = seed.user_accounts.unionByName(promoted)
    seed.attendance = spark.createDataFrame(
        [(i + 1, s, c, True, ts(30), 3) for i, (s, c) in enumerate([(1, 1), (1, 2), (2, 1), (2, 1), (3, 1), (4, 2), (5, 3)])],
        SCHEMAS["attendance"])
    calls = [(2, "view_grades", None), (10, "view_grades", "not json"), (4, "view_grades", {}), (3, "view_grades", {}),
             (10, "view_attendance", {}), (2, "view_attendance", {"course_id": "2"}), (2, "view_attendance", None),
             (1, "view_attendance", {"student_id": "5"}), (1, "view_attendance", {"student_id": "9" * 30}),
             (2, "view_attendance", {"student_id": "4", "course_id": "2"}), (3, "view_attendance", {"student_id": 2}),
             (3, "view_attendance", {"course_id": "3"}), (4, "view_attendance", {"student_id": "2", "course_id": "1"}),
             (5, "view_attendance", {"course_id": "2"}), (9, "view_attendance", {}), (4, "view_student_profile", {}),
             (3, "view_student_profile", {"student_id": 4}), (10, "view_student_profile", {"student_id": 1}),
             (2, "view_student_profile", {"student_id": 5}), (1, "view_student_profile", {"student_id": 5})]
    seen = {kind: set() for kind in ("view_student_profile", "view_grades", "view_attendance")}
    for who, kind, body in calls:
        seen[kind] |= {(who, s) for s in shown_students(seed, who, kind, body)}
    links = {(r.user_id, r.student_id) for r in seed.user_accounts.collect()}
    everything = set.union(*seen.values()) - links
    expected = {s: tuple(len({w for w, t in pairs if t == s}) for pairs in (*seen.values(), everything))
                for s in range(1, 6)}
    log = seed.calls([(i, *c) for i, c in enumerate(calls)])
    got = disclosure_report(log.union(log), seed.user_accounts, seed.proc_grants, seed.student, seed.enrollment,
                            seed.ta_course, seed.grades, seed.attendance).collect()
    assert {r.student_id: tuple(r)[1:] for r in got} == expected
    assert all(seen.values())


@pytest.mark.parametrize("max_listed", [100, 2])
def test_readers_who_share_several_courses_with_a_student_count_once(spark, monkeypatch, max_listed):
    monkeypatch.setattr(disclosures, "MAX_LISTED", max_listed)
    r, seed = random.Random(5), Seed(spark)
    levels = {s: r.choice([1, 2, 3, None]) for s in range(1, 61)}
    attended = {s: {1} | set(r.sample(range(2, 8), r.randrange(4))) if s % 5 else {r.randrange(2, 8)} for s in levels}
    # Accounts 100 to 139 are TAs, some of them students too; 140 to 149 are Instructors.
    accounts = {u: ("TA" if u < 140 else "Instructor", r.choice([1, 2, 3]), r.choice([None, u - 99])) for u in range(100, 150)}
    read = {u: set(r.sample(range(1, 8), r.randrange(1, 5))) for u in accounts}
    graded = set(range(1, 61, 2))
    calls = [(u, "view_attendance", {}) if role == "TA" else (u, "view_attendance", {"course_id": str(c)})
             for u, (role, _, _) in accounts.items() for c in read[u]]
    opened_grades = {u for u in accounts if u >= 140 and u % 2}
    calls += [(u, "view_grades", {}) for u in opened_grades]
    profiles = {(u, s) for u in range(140, 150) for s in r.sample(range(1, 61), 5)}
    calls += [(u, "view_student_profile", {"student_id": s}) for u, s in sorted(profiles)]

    def table(name, rows, names):
        schema = SCHEMAS[name]
        plain = spark.createDataFrame(rows, ", ".join(f"{n} {schema[n].dataType.simpleString()}" for n in names))
        return plain.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])

    got = disclosure_report(
        seed.calls([(i, *c) for i, c in enumerate(calls)]),
        table("user_accounts", [(u, *a) for u, a in accounts.items()], ["user_id", "role", "clearance_level", "student_id"]),
        seed.proc_grants, table("student", list(levels.items()), ["student_id", "clearance_level"]), seed.enrollment,
        table("ta_course", [(u, c) for u in range(100, 140) for c in read[u]], ["ta_user_id", "course_id"]),
        table("grades", [(s, False) for s in graded], ["student_id", "is_published"]),
        table("attendance", [(s, c) for s in attended for c in attended[s]], ["student_id", "course_id"])).collect()
    expected = {}
    for s, level in levels.items():
        cleared = {u for u, (_, clearance, _) in accounts.items() if level is not None and level <= clearance}
        kinds = ({u for u in cleared if (u, s) in profiles}, opened_grades if s in graded else set(),
                 {u for u in cleared if read[u] & attended[s]})
        others = {u for u in set.union(*kinds) if accounts[u][2] != s}
        expected[s] = tuple(len(k) for k in (*kinds, others))
    assert {g.student_id: tuple(g)[1:] for g in got} == expected


def test_readers_of_a_busy_course_are_counted_not_listed(spark):
    readers = spark.range(3000).select(
        (F.col("id") % 3).alias("clearance"), F.lit(0).alias("g"), F.array(F.lit(1), F.col("id") % 500 + 2).alias("courses"))
    rows = disclosures.readers_by_course(readers).where("course_id = 1").collect()
    assert sorted((r.clearance, r.busier, r.n) for r in rows) == [(0, [], 1000), (1, [], 1000), (2, [], 1000)]


def test_refused_rows_take_their_dependents_along(spark, tmp_path):
    seed = Seed(spark)
    nameless = F.when(F.col("student_id") != 2, F.col("full_name"))
    seed.student = seed.student.withColumn("full_name", nameless)
    twice = seed.enrollment.where("enrollment_id in (1, 2)").withColumn("enrollment_id", F.col("enrollment_id") + 100)
    seed.enrollment = seed.enrollment.unionByName(twice).withColumn(
        "enroll_date", F.when(~F.col("enrollment_id").isin(2, 3), F.col("enroll_date")))
    seed.attendance = spark.createDataFrame(
        [(1, 1, 1, True, ts(30), 5), (2, 1, 1, True, ts(30), 3), (3, 1, 1, None, ts(30), 77), (4, 1, 9, True, ts(30), None)],
        SCHEMAS["attendance"])
    tables = {n: getattr(seed, n) for n in RECORD_TABLES}
    got = load_constrained(spark, tables, ts(500), str(tmp_path / "first"))
    enrolled = {r.enrollment_id for r in seed.enrollment.where("student_id = 2").collect()}
    expected = {("student", 2, "ROW_RULE"), ("user_accounts", 5, "MISSING_PARENT"), ("grades", 3, "MISSING_PARENT"),
                ("enrollment", 101, "DUPLICATE_KEY"), ("attendance", 1, "MISSING_PARENT"),
                ("attendance", 3, "ROW_RULE"), ("attendance", 4, "MISSING_PARENT")}
    expected |= {("enrollment", e, "MISSING_PARENT") for e in enrolled}
    assert {tuple(r) for r in got.collect()} == expected
    loaded = {n: spark.read.parquet(os.path.join(tmp_path, "first", "loaded", n)) for n in RECORD_TABLES}
    assert loaded["enrollment"].where("enrollment_id = 3").first().enroll_date == ts(500)
    refused = spark.read.parquet(os.path.join(tmp_path, "first", "quarantine", "enrollment"))
    assert refused.where("enrollment_id = 2").first().enroll_date is None
    for name, table in tables.items():
        kept_out = spark.read.parquet(os.path.join(tmp_path, "first", "quarantine", name))
        assert kept_out.columns == [*table.columns, "refusal"]
        assert loaded[name].count() + kept_out.count() == table.count()
    assert load_constrained(spark, loaded, ts(500), str(tmp_path / "again")).count() == 0
