"""Grades as students saw them, against going through the log event by event."""

from __future__ import annotations

import os
from decimal import Decimal

from custodia.plans import jobs
from custodia.sources.portal_log import distinct_calls
from custodia.sources.tables import Tables
from tests.fixtures import GRANTS, Seed, ts


def test_publications_before_and_after_a_read(spark, tmp_path):
    """Student 1 has grade 1, published at hour 20, and grade 2, not published; calls run at hour 100 + seq."""
    seed = Seed(spark)
    spark.conf.set("custodia.table.key", seed.key.hex())
    try:
        log = seed.calls([
            (1, 4, "view_grades", {}), (2, 2, "set_grade_published", {"grade_id": 2, "publish": True}),
            (3, 4, "view_grades", {}), (3, 4, "view_grades", {}),
            (4, 2, "set_grade_published", {"grade_id": 1, "publish": False}),
            (5, 4, "set_grade_published", {"grade_id": 2, "publish": False}), (6, 4, "view_grades", {}),
            (7, 2, "view_grades", {}), (8, 9, "view_grades", {})])
        for name in ("user_accounts", "proc_grants", "grades"):
            getattr(seed, name).write.parquet(str(tmp_path / f"{name}.parquet"))
        log.write.parquet(str(tmp_path / "portal_requests.parquet"))
        found = sorted(map(tuple, jobs.grades_as_seen(spark, str(tmp_path)).collect()))
    finally:
        from tests.conftest import EXPORT_KEY
        spark.conf.set("custodia.table.key", EXPORT_KEY)
    first, second = (1, 1, Decimal("88.50"), ts(20)), (2, 2, Decimal("91.00"), ts(102))
    assert found == [(1, *first), (3, *first), (3, *second), (6, *second)]
    assert ("Student", "view_grades") in GRANTS


def test_exported_log_event_by_event(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, root)
    accounts = {r.user_id: r for r in t.user_accounts.collect()}
    may_read = ("Student", "view_grades") in {tuple(r) for r in t.proc_grants.collect()}
    accepted = {r.seq: r for r in jobs.publish_grades(spark, root).collect() if r.reject_reason is None}
    grades = {r.grade_id: r for r in t.grades.collect()}
    events = [(r.published_date or r.date_entered, 0, 0, r.grade_id, True) for r in grades.values() if r.is_published]
    for r in distinct_calls(t.portal_requests).collect():
        time = r.submitted_at or r.received_at
        actor = accounts.get(r.actor_user_id)
        if r.seq in accepted:
            if time >= grades[accepted[r.seq].grade_id].date_entered:
                events.append((time, 1, r.seq, accepted[r.seq].grade_id, accepted[r.seq].publish))
        elif r.operation == "view_grades" and may_read and actor and actor.role == "Student" and actor.student_id:
            events.append((time, 1, r.seq, None, actor.student_id))
    shown: dict[int, dict] = {}
    expected = []
    for time, _, seq, grade, value in sorted(events, key=lambda e: e[:3]):
        if grade is None:
            expected += [(seq, g, grades[g].course_id, at) for g, at in shown.get(value, {}).items()]
        elif value:
            shown.setdefault(grades[grade].student_id, {})[grade] = time
        else:
            shown.get(grades[grade].student_id, {}).pop(grade, None)
    found = jobs.grades_as_seen(spark, root).select("seq", "grade_id", "course_id", "published_at").collect()
    assert sorted(map(tuple, found)) == sorted(expected) and expected
