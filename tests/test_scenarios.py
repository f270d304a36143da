"""Security scenarios on the small seed: reads, suppression, ordered checks, competing writes."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custodia.errors import AccessDenied
from custodia.functions import crypto
from custodia.operators import accounts, aggregates, reads, writes
from custodia.operators.policy import authorize_requests
from tests.fixtures import GRANTS, OTHER_KEY, TEST_KEY, Seed


@pytest.fixture(scope="module")
def seed(spark):
    return Seed(spark)


def ids(df, col):
    return [r[col] for r in df.collect()]


def test_safe_average_keeps_only_groups_of_three(seed):
    rows = aggregates.safe_avg_grades(seed.grades, TEST_KEY).collect()
    assert [(r.course_id, r.avg_grade, r.records_count) for r in rows] == [
        (1, Decimal("82.166666"), 3)]
    small = {r.course_id: r.records_count
             for r in aggregates.suppressed_courses(seed.grades).collect()}
    assert small == {2: 1}


def test_new_course_with_two_grades_stays_hidden(seed):
    log = seed.calls([(1, 2, "insert_grade", {"student_id": 1, "course_id": 4, "grade": 90}),
                      (2, 2, "insert_grade", {"student_id": 3, "course_id": 4, "grade": 70})])
    checked = writes.check_grade_entries(log, seed.user_accounts, seed.proc_grants,
                                         seed.student, seed.course)
    numbered = writes.number_grade_entries(checked, seed.grades)
    assert ids(numbered.orderBy("seq"), "grade_id") == [5, 6]
    grades = seed.grades.unionByName(writes.new_grade_rows(numbered, TEST_KEY))
    courses = ids(aggregates.safe_avg_grades(grades, TEST_KEY), "course_id")
    assert courses == [1]


def test_dashboard_counts(seed):
    r = aggregates.dashboard_counts(seed.user_accounts, seed.role_requests, seed.grades).collect()
    assert [tuple(x) for x in r] == [(9, 0, 4)]


def test_staff_and_student_grade_listings(seed):
    staff = reads.grades_staff(seed.grades, seed.user_accounts, seed.proc_grants, 2, TEST_KEY)
    assert ids(staff, "grade_id") == [4, 3, 2, 1]
    mine = reads.grades_student(seed.grades, seed.user_accounts, seed.proc_grants, 4, TEST_KEY)
    assert [(r.grade_id, r.grade) for r in mine.collect()] == [(1, Decimal("88.50"))]
    with pytest.raises(AccessDenied):
        reads.grades_staff(seed.grades, seed.user_accounts, seed.proc_grants, 3, TEST_KEY)
    with pytest.raises(AccessDenied):
        reads.grades_student(seed.grades, seed.user_accounts, seed.proc_grants, 2, TEST_KEY)


def test_attendance_scopes(seed):
    ta = reads.attendance_ta(seed.attendance, seed.student, seed.ta_course, seed.user_accounts,
                             seed.proc_grants, 3)
    assert ids(ta, "attendance_id") == [3, 2, 1]
    # A Student asking for another student's rows gets only its own.
    own = reads.attendance_student(seed.attendance, seed.student, seed.user_accounts,
                                   seed.proc_grants, 5)
    assert ids(own, "attendance_id") == [2]
    staff = reads.attendance_staff(seed.attendance, seed.student, seed.user_accounts,
                                   seed.proc_grants, 1, student_id="abc", course_id="1")
    assert ids(staff, "attendance_id") == [3, 2, 1]
    staff = reads.attendance_staff(seed.attendance, seed.student, seed.user_accounts,
                                   seed.proc_grants, 1, student_id="2")
    assert ids(staff, "attendance_id") == [2]


def test_direct_table_access_and_unknown_principals_are_denied(seed):
    log = seed.calls([(1, 4, "select_student_table", {}), (2, None, "view_grades", {}),
                      (3, 777, "view_grades", {}), (4, 4, "view_grades", {}),
                      (5, 1, "request_role", {})])
    got = {r.seq: r.allowed for r in
           authorize_requests(log, seed.user_accounts, seed.proc_grants).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 5: False}


def test_every_grant_cell(seed):
    ops = sorted({op for _, op in GRANTS})
    actors = {"Admin": 1, "Instructor": 2, "TA": 3, "Student": 4, "Guest": 9}
    rows, n = [], 0
    for role, uid in actors.items():
        for op in ops:
            n += 1
            rows.append((n, uid, op, {}))
    log = seed.calls(rows)
    got = {(r.role, r.operation): r.allowed for r in
           authorize_requests(log, seed.user_accounts, seed.proc_grants).collect()}
    granted = set(GRANTS) - {("Admin", "request_role")}
    for role in actors:
        for op in ops:
            assert got[(role, op)] == ((role, op) in granted), (role, op)


def test_writer_clearance_below_student_is_rejected(seed):
    # The owner raises student 3 to level 4; a level-3 instructor may no longer grade them.
    reclass = seed.calls([(1, None, "reclassify_student", {"student_id": 3, "clearance_level": 4})])
    latest = writes.reclassify_students(reclass, seed.student)
    student = writes.apply_reclassifications(seed.student, latest)
    log = seed.calls([(2, 2, "insert_grade", {"student_id": 3, "course_id": 4, "grade": 77.5}),
                      (3, 1, "insert_grade", {"student_id": 3, "course_id": 4, "grade": 77.5})])
    got = {r.seq: r.reject_reason for r in writes.check_grade_entries(
        log, seed.user_accounts, seed.proc_grants, student, seed.course).collect()}
    assert got == {2: "CLEARANCE_TOO_LOW", 3: None}
    # A level-2 TA then no longer sees that student's profile; an Admin does.
    look = seed.calls([(4, 3, "view_student_profile", {"student_id": 3}),
                       (5, 1, "view_student_profile", {"student_id": 3})])
    prof = reads.student_profiles(look, seed.user_accounts, seed.proc_grants, student,
                                  seed.ta_course, seed.enrollment).collect()
    assert [(r.seq, r.reject_reason, r.student_id) for r in prof] == [(5, None, 3)]


def test_profile_lookups_give_reasons(seed, spark):
    from tests.fixtures import ts
    # A sixth student, enrolled only in course 3, which the TA does not assist.
    extra = spark.createDataFrame(
        [(6, None, "Student Name 6", "stud6@uni.test", None, None, "CS", 2)],
        seed.student.schema)
    student = seed.student.unionByName(extra)
    enrollment = seed.enrollment.unionByName(
        spark.createDataFrame([(11, 6, 3, ts(11))], seed.enrollment.schema))
    look = seed.calls([
        (1, 4, "view_student_profile", {"student_id": 5}),  # a Student always sees itself
        (2, 3, "view_student_profile", {}),
        (3, 3, "view_student_profile", {"student_id": 6}),
        (7, 3, "view_student_profile", {"student_id": 5}),
        (4, 3, "view_student_profile", {"student_id": "2"}),
        (5, 9, "view_student_profile", {"student_id": 1}),
        (6, 2, "view_student_profile", {}),  # an Instructor without id: no row
    ])
    got = {r.seq: (r.reject_reason, r.student_id) for r in reads.student_profiles(
        look, seed.user_accounts, seed.proc_grants, student, seed.ta_course,
        enrollment).collect()}
    assert got == {1: (None, 1), 2: ("STUDENT_ID_REQUIRED", None),
                   3: ("NOT_IN_TA_COURSES", None), 4: ("BAD_INPUT", None),
                   5: ("ROLE_DENIED", None), 7: (None, 5)}


def test_attendance_checks_in_order(seed):
    log = seed.calls([
        (1, 3, "record_attendance", {"student_id": 2, "course_id": 3, "status": True}),
        (2, 3, "record_attendance", {"student_id": 2, "course_id": 2, "status": True}),
        (3, 3, "record_attendance", {"student_id": 1, "course_id": 2, "status": False}),
        (4, 4, "record_attendance", {"student_id": 1, "course_id": 1, "status": True}),
        (5, 2, "record_attendance", {"student_id": 99, "course_id": 1, "status": True}),
        (6, 2, "record_attendance", {"student_id": 1, "course_id": 99, "status": True}),
        (7, 2, "record_attendance", {"student_id": 1, "course_id": 1, "status": "true"}),
        (3, 3, "record_attendance", {"student_id": 1, "course_id": 2, "status": False}),
    ])
    checked = writes.check_attendance_records(log, seed.user_accounts, seed.proc_grants,
                                              seed.student, seed.course, seed.ta_course,
                                              seed.enrollment)
    numbered = writes.number_attendance_records(checked, seed.attendance)
    got = {r.seq: (r.reject_reason, r.attendance_id) for r in numbered.collect()}
    assert got == {1: ("TA_NOT_ASSIGNED", None), 2: ("NOT_ENROLLED", None), 3: (None, 4),
                   4: ("ROLE_DENIED", None), 5: ("STUDENT_NOT_FOUND", None),
                   6: ("COURSE_NOT_FOUND", None), 7: ("BAD_INPUT", None)}


def test_role_requests_and_competing_decisions(seed, spark):
    req = seed.calls([
        (1, 1, "request_role", {"requested_role": "TA", "reason": "long enough"}),
        (2, 4, "request_role", {"requested_role": " Instructor ", "reason": "\tI teach well\t"}),
        (3, 4, "request_role", {"requested_role": "Dean", "reason": "promotion please"}),
        (4, 3, "request_role", {"requested_role": "Admin", "reason": " ok "}),
        (5, 5, "request_role", {"requested_role": "TA", "reason": "I help a lot"}),
    ])
    checked = writes.check_role_requests(req, seed.user_accounts, seed.proc_grants)
    numbered = writes.number_role_requests(checked, seed.role_requests)
    got = {r.seq: (r.reject_reason, r.request_id, r.requested_role, r.reason)
           for r in numbered.collect()}
    assert got == {1: ("ROLE_DENIED", None, "TA", "long enough"),
                   2: (None, 1, "Instructor", "I teach well"),
                   3: ("INVALID_ROLE", None, "Dean", "promotion please"),
                   4: ("REASON_TOO_SHORT", None, "Admin", "ok"),
                   5: (None, 2, "TA", "I help a lot")}
    requests = writes.new_request_rows(numbered)
    # Request 1 is approved then denied; request 2 is denied by a non-admin, then approved.
    dec = seed.calls([
        (10, 1, "approve_role_request", {"request_id": 1}),
        (11, 1, "deny_role_request", {"request_id": 1}),
        (12, 2, "deny_role_request", {"request_id": 2}),
        (13, 1, "approve_role_request", {"request_id": 2}),
        (14, 1, "approve_role_request", {"request_id": 3}),
        (15, 1, "deny_role_request", {"request_id": "2"}),
    ])
    out = writes.decide_role_requests(dec, seed.user_accounts, seed.proc_grants, requests)
    got = {r.seq: (r.reject_reason, r.user_id, r.new_role, r.final) for r in out.collect()}
    assert got == {10: (None, 4, "Instructor", True), 11: ("REQUEST_NOT_PENDING", None, None, False),
                   12: ("ROLE_DENIED", None, None, False), 13: (None, 5, "TA", True),
                   14: ("REQUEST_NOT_PENDING", None, None, False),
                   15: ("BAD_INPUT", None, None, False)}
    tables = writes.apply_decisions(requests, seed.user_accounts, out)
    roles = {r.user_id: r.role for r in tables["user_accounts"].collect()}
    assert roles[4] == "Instructor" and roles[5] == "TA" and roles[6] == "Student"
    status = {r.request_id: r.status for r in tables["role_requests"].collect()}
    assert status == {1: "Approved", 2: "Approved"}


def test_two_approvals_for_one_user_keep_the_last(seed, spark):
    from tests.fixtures import ts
    requests = spark.createDataFrame(
        [(1, 4, "Student", "TA", "first try", "Pending", ts(1)),
         (2, 4, "Student", "Admin", "second try", "Pending", ts(2))],
        seed.role_requests.schema)
    dec = seed.calls([(2, 1, "approve_role_request", {"request_id": 2}),
                      (1, 1, "approve_role_request", {"request_id": 1})])
    out = writes.decide_role_requests(dec, seed.user_accounts, seed.proc_grants, requests)
    got = {r.seq: (r.new_role, r.final) for r in out.collect()}
    assert got == {1: ("TA", False), 2: ("Admin", True)}


def test_publish_last_accepted_call_wins(seed):
    log = seed.calls([
        (1, 2, "set_grade_published", {"grade_id": 2, "publish": True}),
        (2, 2, "set_grade_published", {"grade_id": 2, "publish": False}),
        (3, 4, "set_grade_published", {"grade_id": 2, "publish": True}),
        (4, 2, "set_grade_published", {"grade_id": 1, "publish": True}),
        (5, 2, "set_grade_published", {"grade_id": 42, "publish": True}),
        (5, 2, "set_grade_published", {"grade_id": 42, "publish": True}),
    ])
    out = writes.publish_grades(log, seed.user_accounts, seed.proc_grants, seed.grades)
    got = {r.seq: (r.reject_reason, r.final, r.published_date is not None) for r in out.collect()}
    assert got == {1: (None, False, True), 2: (None, True, False), 3: ("ROLE_DENIED", False, False),
                   4: (None, True, True), 5: ("GRADE_NOT_FOUND", False, False)}
    new = {r.grade_id: (r.is_published, r.published_date)
           for r in writes.apply_publications(seed.grades, out).collect()}
    assert new[2] == (False, None)
    assert new[1][0] is True and new[1][1] is not None and new[3] == (True, new[3][1])


def test_own_profile_edit_overwrites_omitted_fields(seed):
    log = seed.calls([
        (1, 4, "edit_my_profile", {"full_name": " New Name ", "email": "n@uni.test"}),
        (2, 2, "edit_my_profile", {"full_name": "Prof", "email": "p@uni.test", "dob": "1970-01-01"}),
        (3, 3, "edit_my_profile", {"full_name": "Assist", "email": "a@uni.test"}),
        (4, 5, "edit_my_profile", {"full_name": "X", "email": "x@uni.test", "dob": "2001-02-30"}),
        (5, 9, "edit_my_profile", {"full_name": "G", "email": "g@uni.test"}),
    ])
    out = writes.edit_own_profiles(log, seed.user_accounts, seed.proc_grants)
    got = {r.seq: (r.reject_reason, r.target_table, r.target_id) for r in out.collect()}
    assert got == {1: (None, "student", 1), 2: (None, "instructor", 1),
                   3: (None, "user_accounts", 3), 4: ("BAD_INPUT", "student", 2),
                   5: ("ROLE_DENIED", None, None)}
    t = writes.apply_own_profile_edits(seed.student, seed.instructor, seed.user_accounts, out)
    s1 = [r for r in t["student"].collect() if r.student_id == 1][0]
    assert (s1.full_name, s1.email, s1.dob, s1.department) == ("New Name", "n@uni.test", None, None)
    i1 = [r for r in t["instructor"].collect() if r.instructor_id == 1][0]
    assert i1.full_name == "Prof"
    u3 = [r for r in t["user_accounts"].collect() if r.user_id == 3][0]
    assert (u3.full_name, u3.email) == ("Assist", "a@uni.test")


def test_logins(seed, spark):
    from custodia.schemas import SCHEMAS
    from tests.fixtures import ts
    attempts = spark.createDataFrame([
        (1, ts(1), "Student", "stud.one", "pw-s1"),
        (2, ts(1), "TA", "stud.one", "pw-s1"),
        (3, ts(1), "Guest", "guest", None),
        (4, ts(1), None, " admin.one ", "pw-admin"),
        (5, ts(1), None, "admin.one", ""),
        (6, ts(1), None, "  ", "pw-s1"),
        (4, ts(1), None, " admin.one ", "pw-admin"),
    ], SCHEMAS["login_attempts"])
    v = {r.attempt_id: r.user_id for r in
         accounts.verify_credentials(attempts, seed.user_accounts, TEST_KEY).collect()}
    assert v == {1: 4, 3: 9}
    r = {x.attempt_id: (x.user_id, x.role) for x in
         accounts.resolve_logins(attempts, seed.user_accounts, TEST_KEY).collect()}
    assert r == {1: (4, "Student"), 2: (4, "Student"), 3: (None, None), 4: (1, "Admin"),
                 5: (None, None), 6: (None, None)}


def test_unreadable_cells_read_as_null(seed, spark):
    old = spark.createDataFrame([("77.25",)], "v string").select(
        F.lit(9).cast("long").alias("grade_id"), crypto.encrypt(F.col("v"), OTHER_KEY).alias("c"))
    got = old.select(crypto.decrypt_decimal(F.col("c"), TEST_KEY).alias("g")).collect()
    assert got[0].g is None
    phones = [r.p for r in seed.student.select(
        crypto.decrypt_text(F.col("phone_enc"), TEST_KEY).alias("p")).orderBy("p").collect()]
    assert phones == [f"555-010{i}" for i in range(1, 6)]


def test_results_do_not_depend_on_partitioning(seed):
    log = seed.calls([(i, 2 if i % 3 else 4, "set_grade_published",
                       {"grade_id": 1 + i % 4, "publish": bool(i % 2)}) for i in range(1, 40)])
    a = {tuple(r) for r in writes.publish_grades(log, seed.user_accounts, seed.proc_grants,
                                                 seed.grades).collect()}
    b = {tuple(r) for r in writes.publish_grades(log.repartition(7), seed.user_accounts,
                                                 seed.proc_grants, seed.grades).collect()}
    assert a == b


def test_grade_histogram_withholds_small_bands(seed, spark):
    from tests.fixtures import ts
    extra = spark.createDataFrame(
        [(10 + i, 4, 1, str(v), True) for i, v in enumerate(["81.00", "89.75", "70.25"])],
        "grade_id long, student_id long, course_id long, g string, p boolean",
    ).select("grade_id", crypto.encrypt(F.col("student_id"), TEST_KEY).alias("student_id_enc"),
             "student_id", "course_id", crypto.encrypt(F.col("g"), TEST_KEY).alias("grade_enc"),
             F.col("p").alias("is_published"), F.lit(ts(1)).cast("timestamp_ntz")
             .alias("date_entered"), F.lit(None).cast("timestamp_ntz").alias("published_date"))
    grades = seed.grades.unionByName(extra)
    got = {(r.course_id, r.band_start): r.records_count
           for r in aggregates.safe_grade_histogram(grades, TEST_KEY).collect()}
    # Course 1 holds 88.50, 83.00, 81.00, 89.75 (band 80) and 75.00, 70.25 (band 70).
    assert got == {(1, 80): 4}
