"""Streaming building blocks on small landing folders built by the tests.

The log rows here are made up for the tests: a few calls, one delivered twice
in different files, landing in three files with a restart after each.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from custodia.sources import portal_log
from custodia.streaming import portal_stream
from custodia.streaming.sinks import committed, read_output
from tests.fixtures import TEST_KEY, Seed


@pytest.fixture(scope="module")
def seed_spark(spark):
    return spark, Seed(spark)


def _land(seed, folder, rows):
    seed.calls(rows).write.mode("append").parquet(folder)


def test_ingest_survives_restarts_and_repeats(seed_spark, tmp_path):
    spark, seed = seed_spark
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    files = [
        [(1, 2, "insert_grade", {"student_id": 1, "course_id": 1, "grade": 70}),
         (2, 4, "view_grades", {})],
        [(3, 2, "insert_grade", {"student_id": 1, "grade": "70"}),
         (1, 2, "insert_grade", {"student_id": 1, "course_id": 1, "grade": 70})],
        [(4, 9, "delete_grade", {}), (5, 1, "list_users", "[]"),
         (2, 4, "view_grades", {})],
    ]
    for rows in files:
        _land(seed, landing, rows)
        portal_stream.start_ingest(spark, landing, out, ck).awaitTermination()
    got = {r.seq: r.status for r in portal_stream.ingested_calls(spark, out).collect()}
    assert got == {1: "OK", 2: "OK", 3: "BAD_INPUT", 4: "UNKNOWN_OPERATION", 5: "BAD_JSON"}
    batch = {r.seq: r.status for r in
             portal_log.validated_calls(spark.read.parquet(landing)).collect()}
    assert got == batch
    typed = read_output(spark, os.path.join(out, "commands"), "insert_grade").collect()
    assert [(r.seq, r.student_id, r.course_id, str(r.grade)) for r in typed] == [
        (1, 1, 1, "70.00")]


def test_replayed_batch_appends_nothing_twice(seed_spark, tmp_path):
    spark, seed = seed_spark
    out = str(tmp_path / "out")
    batch = portal_stream.grade_entry_applier(seed, TEST_KEY, out)
    calls = seed.calls([
        (1, 2, "insert_grade", {"student_id": 1, "course_id": 1, "grade": 70}),
        (2, 2, "insert_grade", {"student_id": 2, "course_id": 1, "grade": 71}),
        (3, 4, "insert_grade", {"student_id": 2, "course_id": 1, "grade": 71}),
    ])
    batch(calls, 0)
    assert committed(spark, out, ["outcomes", "grades", "rejected", "high_water"], 0)
    batch(calls, 0)  # the same micro-batch again, as after a restart
    later = seed.calls([(4, 1, "insert_grade", {"student_id": 3, "course_id": 2, "grade": 60})])
    batch(later, 1)
    grades = read_output(spark, out, "grades")
    assert sorted(r.grade_id for r in grades.collect()) == [5, 6, 7]
    outcomes = {r.seq: (r.reject_reason, r.grade_id) for r in
                portal_stream.applied_outcomes(spark, out).collect()}
    assert outcomes == {1: (None, 5), 2: (None, 6), 3: ("ROLE_DENIED", None), 4: (None, 7)}
    assert grades.where(F.col("grade_id") == 7).select("student_id").collect()[0][0] == 3
