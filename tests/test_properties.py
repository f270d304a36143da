"""Batches equal a one-by-one replay in seq order, whatever the calls and their order.

The replays below apply the same rules to one call at a time in plain Python,
on the seed's roles, grades and requests.
"""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from custodia.operators import writes
from tests.fixtures import Seed, ts

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Seed accounts: 1 Admin, 2 Instructor, 3 TA, 4 Student, 777 unknown.
ACTORS = [1, 2, 3, 4, 777, None]
MAY_PUBLISH = {1, 2}
MAY_DECIDE = {1}


@pytest.fixture(scope="module")
def seed(spark):
    return Seed(spark)


publish_calls = st.lists(
    st.tuples(st.sampled_from(ACTORS), st.integers(1, 6),
              st.sampled_from([True, False, "yes", None])),
    min_size=1, max_size=25)


@SETTINGS
@given(calls=publish_calls, data=st.data())
def test_publish_batch_equals_sequential_replay(seed, calls, data):
    seqs = data.draw(st.permutations(list(range(1, len(calls) + 1))))
    rows = []
    for seq, (actor, gid, pub) in zip(seqs, calls):
        body = {"grade_id": gid} if pub is None else {"grade_id": gid, "publish": pub}
        rows.append((seq, actor, "set_grade_published", body))
    out = writes.publish_grades(seed.calls(rows), seed.user_accounts, seed.proc_grants,
                                seed.grades)
    final = {r.grade_id: (r.is_published, r.published_date)
             for r in writes.apply_publications(seed.grades, out).collect()}

    state = {r.grade_id: (r.is_published, r.published_date) for r in seed.grades.collect()}
    for seq, actor, _, body in sorted(rows):
        pub = body.get("publish")
        if actor not in MAY_PUBLISH or not isinstance(pub, bool) or body["grade_id"] not in state:
            continue
        state[body["grade_id"]] = (pub, ts(100 + seq) if pub else None)
    assert final == state


decision_calls = st.lists(
    st.tuples(st.sampled_from(["approve_role_request", "deny_role_request"]),
              st.sampled_from([1, 1, 1, 2, 777]), st.integers(1, 5)),
    min_size=1, max_size=20)


@SETTINGS
@given(calls=decision_calls)
def test_decisions_equal_sequential_replay(seed, spark, calls):
    # Requests 1-3 pending (3 asks for an unknown role), 4 already approved; 5 does not exist.
    requests = spark.createDataFrame([
        (1, 4, "Student", "TA", "a reason", "Pending", ts(1)),
        (2, 5, "Student", "Instructor", "a reason", "Pending", ts(2)),
        (3, 6, "Student", "Dean", "a reason", "Pending", ts(3)),
        (4, 7, "Student", "TA", "a reason", "Approved", ts(4)),
    ], seed.role_requests.schema)
    rows = [(i + 1, actor, op, {"request_id": rid}) for i, (op, actor, rid) in enumerate(calls)]
    out = writes.decide_role_requests(seed.calls(rows), seed.user_accounts, seed.proc_grants,
                                      requests)
    got = {r.seq: r.reject_reason for r in out.collect()}
    tables = writes.apply_decisions(requests, seed.user_accounts, out)
    got_status = {r.request_id: r.status for r in tables["role_requests"].collect()}
    got_roles = {r.user_id: r.role for r in tables["user_accounts"].collect()}

    status = {r.request_id: r.status for r in requests.collect()}
    wanted = {r.request_id: (r.user_id, r.requested_role) for r in requests.collect()}
    roles = {r.user_id: r.role for r in seed.user_accounts.collect()}
    valid = {"Admin", "Instructor", "TA", "Student", "Guest"}
    expect = {}
    for seq, actor, op, body in rows:
        rid = body["request_id"]
        if actor not in MAY_DECIDE:
            expect[seq] = "ROLE_DENIED"
        elif status.get(rid) != "Pending":
            expect[seq] = "REQUEST_NOT_PENDING"
        elif op == "approve_role_request" and wanted[rid][1] not in valid:
            expect[seq] = "INVALID_ROLE"
        else:
            expect[seq] = None
            if op == "approve_role_request":
                status[rid] = "Approved"
                roles[wanted[rid][0]] = wanted[rid][1]
            else:
                status[rid] = "Denied"
    assert got == expect
    assert got_status == status
    assert got_roles == roles


attendance_calls = st.lists(
    st.tuples(st.sampled_from([1, 2, 3, 4]), st.integers(1, 6), st.integers(1, 5)),
    min_size=1, max_size=20)


@SETTINGS
@given(calls=attendance_calls)
def test_attendance_ids_follow_seq_among_accepted(seed, calls):
    rows = [(10 * (i + 1), actor, "record_attendance",
             {"student_id": sid, "course_id": cid, "status": True})
            for i, (actor, sid, cid) in enumerate(calls)]
    checked = writes.check_attendance_records(seed.calls(rows), seed.user_accounts,
                                              seed.proc_grants, seed.student, seed.course,
                                              seed.ta_course, seed.enrollment)
    got = sorted((r.seq, r.attendance_id) for r in
                 writes.number_attendance_records(checked, seed.attendance).collect())
    accepted = [seq for seq, aid in got if aid is not None]
    assert [aid for _, aid in got if aid is not None] == list(range(4, 4 + len(accepted)))
    assert accepted == sorted(accepted)
    # Accepted plus rejected is the input, each call once.
    assert [seq for seq, _ in got] == [r[0] for r in rows]


@SETTINGS
@given(levels=st.lists(st.one_of(st.none(), st.integers(1, 5)), min_size=5, max_size=5))
def test_more_clearance_never_hides_a_row(seed, spark, levels):
    from pyspark.sql import functions as F

    from custodia.operators import reads

    student = seed.student
    for sid, lvl in enumerate(levels, start=1):
        student = student.withColumn(
            "clearance_level",
            F.when(F.col("student_id") == sid, F.lit(lvl).cast("int"))
            .otherwise(F.col("clearance_level")))
    shown = []
    for reader_level in range(1, 6):
        users = seed.user_accounts.withColumn(
            "clearance_level",
            F.when(F.col("user_id") == 2, F.lit(reader_level)).otherwise(F.col("clearance_level")))
        rows = reads.attendance_staff(seed.attendance, student, users, seed.proc_grants, 2)
        shown.append({r.attendance_id for r in rows.collect()})
    for lower, higher in zip(shown, shown[1:]):
        assert lower <= higher
    # Students without a level never show, whatever the reader's level.
    hidden = {i for i, lvl in enumerate(levels, start=1) if lvl is None}
    owner = {r.attendance_id: r.student_id for r in seed.attendance.collect()}
    assert all(owner[a] not in hidden for a in shown[-1])
