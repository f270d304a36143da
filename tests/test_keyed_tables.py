"""Keyed tables: an update changes the rows it should and leaves all other files alone."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from custodia.operators import writes
from custodia.plans import keyed_updates
from custodia.sources import keyed_tables
from custodia.sources.tables import Tables

PARTS = 16


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def files(df) -> dict[str, float]:
    return {f: os.path.getmtime(f.removeprefix("file://").removeprefix("file:")) for f in df.inputFiles()}


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.01"))


def test_untouched_parts_keep_their_files(spark, tables, tmp_path):
    folder = str(tmp_path / "grades")
    keyed_tables.create(tables.grades, "grades", folder, PARTS)
    before = keyed_tables.read(spark, "grades", folder)
    assert rows(before) == rows(tables.grades)
    old_files, old_rows = files(before), rows(before)
    ids = [r[0] for r in tables.grades.select("grade_id").orderBy("grade_id").limit(3).collect()]
    changed = spark.createDataFrame([(i,) for i in ids], "grade_id long")

    def publish(part):
        return part.withColumn("is_published", F.col("is_published") | F.col("grade_id").isin(ids))

    touched = keyed_tables.update("grades", folder, changed, publish)
    after = keyed_tables.read(spark, "grades", folder)
    assert rows(after) == rows(publish(tables.grades))
    kept = {f: t for f, t in old_files.items() if not any(f"/part={p}/" in f for p in touched)}
    assert len(touched) <= 3 and kept and kept.items() <= files(after).items()
    # A reader that holds the old version still reads it.
    assert rows(before) == old_rows


def test_a_stopped_update_changes_nothing(spark, tables, tmp_path, monkeypatch):
    folder = str(tmp_path / "course")
    keyed_tables.create(tables.course, "course", folder, 4)

    def stop(*args):
        raise InterruptedError("stopped")

    monkeypatch.setattr(keyed_tables, "_write_version", stop)
    with pytest.raises(InterruptedError):
        keyed_tables.update("course", folder, tables.course, lambda part: part.limit(0))
    monkeypatch.undo()
    assert rows(keyed_tables.read(spark, "course", folder)) == rows(tables.course)
    # Parts may lose all their rows, and an empty table can still be updated.
    keyed_tables.update("course", folder, tables.course, lambda part: part.limit(0))
    assert keyed_tables.read(spark, "course", folder).count() == 0
    assert keyed_tables.update("course", folder, tables.course, lambda part: part.unionByName(tables.course))
    assert rows(keyed_tables.read(spark, "course", folder)) == rows(tables.course)
    assert keyed_tables.update("course", folder, tables.course.limit(0), lambda part: part) == []


def test_a_batch_equals_rewriting_whole_tables(spark, tables, tmp_path):
    folder = str(tmp_path / "tables")
    keyed_updates.create_keyed_tables(tables, folder, PARTS)
    log, t = tables.followup_requests.unionByName(tables.portal_requests), tables
    touched = keyed_updates.apply_changes(spark, log, t.proc_grants, folder, str(tmp_path / "work"))
    assert all(touched.values())
    decided = writes.decide_role_requests(log, t.user_accounts, t.proc_grants, t.role_requests)
    whole = writes.apply_decisions(t.role_requests, t.user_accounts, decided)
    whole["grades"] = writes.apply_publications(
        t.grades, writes.publish_grades(log, t.user_accounts, t.proc_grants, t.grades))
    whole["student"] = writes.apply_student_edits(
        writes.apply_reclassifications(t.student, writes.reclassify_students(log, t.student)),
        writes.edit_student_profiles(log, t.user_accounts, t.proc_grants, t.student))
    for name, expected in whole.items():
        assert rows(keyed_tables.read(spark, name, os.path.join(folder, name))) == rows(expected), name
