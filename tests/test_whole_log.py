"""Whole-log jobs: the rejection summary, the replay of writes and governed extracts."""

from __future__ import annotations

import datetime as dt
import os
import random

from custodia.plans import jobs, replay
from tests.fixtures import GRANTS, TEST_KEY, Seed, ts

PER_OPERATION = {
    "insert_grade": "insert_grades",
    "record_attendance": "record_attendance",
    "set_grade_published": "publish_grades",
    "request_role": "submit_role_requests",
    "approve_role_request": "approve_role_requests",
    "deny_role_request": "deny_role_requests",
    "edit_student_profile": "edit_student_profiles",
    "edit_my_profile": "edit_own_profiles",
}


def _write_seed(seed: Seed, root: str, log) -> None:
    for name in ("student", "instructor", "course", "enrollment", "user_accounts",
                 "ta_course", "grades", "attendance", "role_requests", "proc_grants"):
        getattr(seed, name).write.parquet(os.path.join(root, f"{name}.parquet"))
    log.write.parquet(os.path.join(root, "portal_requests.parquet"))


MOVES = {"Student": {"TA", "Instructor", "Admin"}, "TA": {"Instructor", "Admin"}}


def _random_calls(rng: random.Random, n: int) -> list[tuple]:
    """Made-up calls of every write operation, many of them asking for and granting roles."""
    def body(seq: int, op: str) -> dict:
        student, name = rng.randint(1, 6), f"Name {rng.randint(1, 999)}"
        return {
            "request_role": {"requested_role": rng.choice(["TA", "Instructor", "Admin", "Admin", "Dean"]),
                             "reason": "made-up reason"},
            "approve_role_request": {"request_id": rng.randint(1, 4 + seq // 6)},
            "deny_role_request": {"request_id": rng.randint(1, 4 + seq // 6)},
            "reclassify_student": {"student_id": student, "clearance_level": rng.randint(1, 5)},
            "insert_grade": {"student_id": student, "course_id": rng.randint(1, 5), "grade": 70},
            "set_grade_published": {"grade_id": rng.randint(1, 6 + seq // 8), "publish": rng.random() < 0.6},
            "record_attendance": {"student_id": student, "course_id": rng.randint(1, 4), "status": True},
            "edit_student_profile": {"student_id": student, "full_name": name, "email": "a@uni.test",
                                     "department": "Law"},
            "edit_my_profile": {"full_name": name, "email": "b@uni.test", "dob": "2001-02-03"},
        }[op]

    ops = ["request_role"] * 3 + ["approve_role_request"] * 3 + ["deny_role_request"] + [
        "reclassify_student", "insert_grade", "insert_grade", "set_grade_published",
        "set_grade_published", "record_attendance", "edit_student_profile", "edit_my_profile"]
    calls = []
    for seq in range(1, n + 1):
        op = rng.choice(ops)
        calls.append((seq, rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 777]), op, body(seq, op)))
    return calls


def _rows(df, key: str, *columns: str) -> dict:
    return {r[key]: [r[c] for c in columns] for r in df.select(key, *columns).collect()}


TABLE_COLUMNS = {
    "user_accounts": ("user_id", "role", "full_name"),
    "student": ("student_id", "clearance_level", "full_name", "email", "department", "dob"),
    "instructor": ("instructor_id", "full_name"),
    "role_requests": ("request_id", "status", "user_id", "current_role", "requested_role"),
    "grades": ("grade_id", "is_published", "published_date", "student_id", "course_id"),
    "attendance": ("attendance_id", "student_id", "course_id", "recorded_by_user_id"),
}


def _one_by_one(seed: Seed, calls: list[tuple]) -> tuple[dict, dict]:
    """Outcomes and tables when each call is applied before the next one is looked at."""
    t = {name: _rows(getattr(seed, name), *cols) for name, cols in TABLE_COLUMNS.items()}
    users, students, requests, grades = (t[n] for n in ("user_accounts", "student", "role_requests", "grades"))
    who = {r.user_id: r for r in seed.user_accounts.collect()}
    enrolled = {(r.student_id, r.course_id) for r in seed.enrollment.collect()}
    assigned = {(r.ta_user_id, r.course_id) for r in seed.ta_course.collect()}
    out = {}

    def apply(seq, actor, op, b):
        role = users[actor][0] if actor in users else None
        sid = b.get("student_id")
        if op == "reclassify_student":
            if sid not in students:
                return "STUDENT_NOT_FOUND"
            students[sid][0] = b["clearance_level"]
            return None
        if (role, op) not in GRANTS or (op == "request_role" and role not in MOVES):
            return "ROLE_DENIED"
        if op == "request_role":
            if b["requested_role"] not in MOVES[role]:
                return "INVALID_ROLE"
            requests[len(requests) + 1] = ["Pending", actor, role, b["requested_role"]]
        elif op in ("approve_role_request", "deny_role_request"):
            request = requests.get(b["request_id"])
            if request is None or request[0] != "Pending":
                return "REQUEST_NOT_PENDING"
            request[0] = "Approved" if op == "approve_role_request" else "Denied"
            if op == "approve_role_request":
                users[request[1]][0] = request[3]
        elif op == "insert_grade":
            if sid not in students:
                return "STUDENT_NOT_FOUND"
            if b["course_id"] > 4:
                return "COURSE_NOT_FOUND"
            if who[actor].clearance_level < students[sid][0]:
                return "CLEARANCE_TOO_LOW"
            grades[len(grades) + 1] = [False, None, sid, b["course_id"]]
        elif op == "set_grade_published":
            if b["grade_id"] not in grades:
                return "GRADE_NOT_FOUND"
            grades[b["grade_id"]][:2] = [b["publish"], ts(100 + seq) if b["publish"] else None]
        elif op == "record_attendance":
            if sid not in students:
                return "STUDENT_NOT_FOUND"
            if role == "TA" and (actor, b["course_id"]) not in assigned:
                return "TA_NOT_ASSIGNED"
            if (sid, b["course_id"]) not in enrolled:
                return "NOT_ENROLLED"
            t["attendance"][len(t["attendance"]) + 1] = [sid, b["course_id"], actor]
        elif op == "edit_student_profile":
            if role == "Student" and who[actor].student_id != sid:
                return "NOT_OWN_PROFILE"
            if sid not in students:
                return "STUDENT_NOT_FOUND"
            students[sid][1:4] = [b["full_name"], b["email"], b["department"]]
        elif role == "Student":
            students[who[actor].student_id][1:] = [b["full_name"], b["email"], None, dt.date(2001, 2, 3)]
        elif role == "Instructor":
            if who[actor].instructor_id is None:
                return "NOT_LINKED"
            t["instructor"][who[actor].instructor_id][0] = b["full_name"]
        else:
            users[actor][1] = b["full_name"]
        return None

    for seq, actor, op, b in calls:
        out[seq] = apply(seq, actor, op, b)
    return out, t


def test_replay_equals_applying_calls_one_by_one(spark, tmp_path):
    seed = Seed(spark)
    calls = _random_calls(random.Random(1), 400)
    root, out = str(tmp_path / "records"), str(tmp_path / "out")
    log = seed.calls(calls)
    _write_seed(seed, root, log.unionByName(log.where("seq % 7 = 0")).orderBy("body"))
    got = {r.seq: r.reject_reason for r in
           replay.replay_request_log(spark, root, TEST_KEY, out=out).collect()}
    want, tables = _one_by_one(seed, calls)
    assert got == want
    for name, cols in TABLE_COLUMNS.items():
        assert _rows(spark.read.parquet(f"{out}/tables/{name}"), *cols) == tables[name], name


def test_replay_follows_a_chain_of_promotions(spark, tmp_path):
    seed = Seed(spark)
    ask = {"requested_role": "Admin", "reason": "made-up reason"}
    log = seed.calls([
        (1, 4, "request_role", ask), (2, 5, "request_role", ask), (3, 6, "request_role", ask),
        (4, 5, "approve_role_request", {"request_id": 3}),
        (5, 1, "approve_role_request", {"request_id": 1}),
        (6, 4, "approve_role_request", {"request_id": 2}),
        (7, 5, "approve_role_request", {"request_id": 3}),
        (8, 6, "set_grade_published", {"grade_id": 5, "publish": True}),
        (9, 6, "insert_grade", {"student_id": 2, "course_id": 3, "grade": 64.5}),
        (10, 6, "set_grade_published", {"grade_id": 5, "publish": True}),
    ])
    root = str(tmp_path / "records")
    _write_seed(seed, root, log)
    got = {r.seq: r.reject_reason for r in replay.replay_request_log(spark, root, TEST_KEY).collect()}
    assert {k: v for k, v in got.items() if v} == {4: "ROLE_DENIED", 8: "GRADE_NOT_FOUND"}


def test_governed_extract_holds_only_what_the_principal_may_read(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    from custodia.operators.policy import first_account
    from custodia.sources.tables import Tables

    users = Tables(spark, root).user_accounts
    expected = {
        "TA": {"public_courses", "attendance", "student_profiles", "my_profile"},
        "Admin": {"public_courses", "grades", "attendance", "users", "pending_requests",
                  "student_profiles", "my_profile"},
        "Guest": {"public_courses"},
        "Student": {"public_courses", "grades", "attendance", "student_profiles"},
    }
    for role, tables in expected.items():
        who = first_account(users, role, "student_id" if role == "Student" else None)
        got = {r.table_name: r.row_count
               for r in replay.governed_extract(spark, root, who, TEST_KEY).collect()}
        assert set(got) == tables, role
        assert got.get("my_profile", 1) == 1
