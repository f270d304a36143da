"""Refusals without a signed-in account, key or grant, and the limits of filters and labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from custodia.errors import AccessDenied, MissingKey
from custodia.operators import aggregates, display, reads
from custodia.operators.policy import first_account
from custodia.plans import jobs
from custodia.runtime import shared_folder
from custodia.sources.tables import Tables
from custodia.streaming import portal_stream
from custodia.streaming.sinks import read_output
from tests.fixtures import TEST_KEY, Seed


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_reads_without_an_account_are_refused(spark, root):
    for job in (jobs.list_users, jobs.grades_staff, jobs.readable_profiles, jobs.public_courses):
        with pytest.raises(AccessDenied):
            job(spark, root, None)


def test_jobs_without_a_key_fail(spark, monkeypatch):
    monkeypatch.delenv("CUSTODIA_TABLE_KEY", raising=False)
    key = spark.conf.get("custodia.table.key")
    spark.conf.unset("custodia.table.key")
    try:
        with pytest.raises(MissingKey):
            jobs.table_key(spark)
    finally:
        spark.conf.set("custodia.table.key", key)


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://head:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        conf, sparkContext = {}, Context

    with pytest.raises(RuntimeError):
        shared_folder(Session)


def test_profiles_follow_the_grants_and_the_visibility_rules(spark, root):
    t = Tables(spark, root)
    tables = (t.student, t.user_accounts, t.proc_grants, t.ta_course, t.enrollment)
    visible = reads.profile_visibility(t.user_accounts, t.ta_course, t.enrollment, t.student)
    ta = visible.first().ta_user_id
    got = {r.student_id for r in reads.readable_profiles(*tables, ta).collect()}
    assert got == {r.student_id for r in visible.where(F.col("ta_user_id") == ta).collect()}
    without = t.proc_grants.where("operation <> 'view_student_profile'")
    staff = first_account(t.user_accounts, "Instructor")
    with pytest.raises(AccessDenied):
        reads.readable_profiles(t.student, t.user_accounts, without, t.ta_course, t.enrollment, staff)


def test_search_finds_only_readable_rows(spark, root):
    t = Tables(spark, root)
    staff = first_account(t.user_accounts, "Instructor")
    found = display.search_listings(t, staff, "absent", "", "").collect()
    listed = {r.attendance_id for r in jobs.attendance_staff(spark, root, staff).where("not status").collect()}
    assert {r.row_id for r in found if r.listing == "attendance"} == listed
    assert {r.listing for r in found} == {"attendance", "courses"}


def test_a_filter_beyond_all_ids_matches_nothing(spark, root):
    staff = first_account(Tables(spark, root).user_accounts, "Instructor")
    assert jobs.attendance_staff(spark, root, staff, "99999999999999999999").count() == 0


def test_small_courses_are_estimated_closely(spark):
    pairs = spark.range(2000).select(F.explode(F.sequence(F.lit(0), F.col("id") % 19)).alias("i"), "id").select(
        F.col("id").alias("course_id"), (F.col("id") * 100 + F.col("i")).alias("student_id"))
    off = aggregates.approx_distinct_attendees(pairs).where("abs(approx_students / (course_id % 19 + 1) - 1) > 0.05")
    assert off.count() == 0


def test_times_show_as_stored_in_every_zone(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2026-03-08 02:30:15.5' AS t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(display._shown_time("t")).first()[0] == "2026-03-08 02:30:15"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_late_calls_and_half_written_batches_are_taken_once(spark, tmp_path):
    """The calls are made up for the test."""
    seed, out = Seed(spark), str(tmp_path / "out")
    batch = portal_stream.grade_entry_applier(seed, TEST_KEY, out)
    call = lambda seq: (seq, 2, "insert_grade", {"student_id": 1, "course_id": 1, "grade": 70})
    first, second = seed.calls([call(5), call(6)]), seed.calls([call(6), call(1), call(7)])
    batch(first, 0)
    half = tmp_path / "out" / "grades" / "batch_id=1" / "attempt=crashed"
    read_output(spark, out, "grades").write.parquet(str(half))
    (half / "_SUCCESS").unlink()
    batch(second, 1)
    batch(second, 1)
    assert sorted(r.seq for r in read_output(spark, out, "outcomes").collect()) == [1, 5, 6, 7]
    ids = [r.grade_id for r in read_output(spark, out, "grades").collect()]
    assert len(ids) == len(set(ids)) == 4
