"""A key rotation that stopped halfway: all grades stay readable, and finishing it is repeatable."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from custodia.functions import crypto
from custodia.operators import rotation
from custodia.plans import jobs
from custodia.sources.tables import Tables
from tests.conftest import EXPORT_KEY
from tests.fixtures import OTHER_KEY


def test_half_rotated_grades(spark, data_dir, tmp_path):
    old, new = bytes.fromhex(EXPORT_KEY), OTHER_KEY
    grades = Tables(spark, os.path.join(data_dir, "sf0.01")).grades
    moved = F.col("grade_id") % 2 == 0
    half = grades.select(*[
        F.when(moved & crypto.decrypt_text(c, old).isNotNull(), crypto.encrypt(crypto.decrypt_text(c, old), new))
        .otherwise(F.col(c)).alias(c) if c in rotation.CELLS else F.col(c) for c in grades.columns])
    plain = {r[0]: r[1] for r in grades.select("grade_id", crypto.decrypt_decimal("grade_enc", old)).collect()}

    found = jobs.resume_key_rotation(spark, half, new, str(tmp_path)).collect()
    assert {r.grade_id: r.grade for r in found} == plain
    cells = {r.grade_id: r.grade_enc for r in grades.collect()}
    for r in found:
        expected = (None if cells[r.grade_id] is None else "NONE" if plain[r.grade_id] is None
                    else "NEW" if r.grade_id % 2 == 0 else "OLD")
        assert r.found_under == expected
    assert {"NEW", "OLD", "NONE", None} == {r.found_under for r in found}

    done = spark.read.schema(grades.schema).parquet(str(tmp_path / "grades")).drop("unreadable")
    after = done.select("grade_id", crypto.decrypt_decimal("grade_enc", new), crypto.decrypt_long("student_id_enc", new))
    assert {r[0]: r[1] for r in after.collect()} == plain
    again = rotation.finish_rotation(done, old, new).drop("unreadable")
    assert again.exceptAll(done).isEmpty() and done.exceptAll(again).isEmpty()
    unreadable = spark.read.parquet(str(tmp_path / "grades")).where(F.length("unreadable") > 0)
    assert {r.grade_id for r in unreadable.collect() if "grade_enc" in r.unreadable} == {
        r.grade_id for r in found if r.found_under == "NONE"}


def test_a_rotation_decrypts_each_cell_at_most_once_per_key(spark):
    cells = spark.range(2).select(F.col("id").alias("grade_id"), *[F.lit(None).cast("binary").alias(c)
                                                                  for c in rotation.CELLS])
    keys = {rotation.NEW: OTHER_KEY, rotation.OLD: bytes.fromhex(EXPORT_KEY)}
    for column, decode in rotation.CELLS.items():
        plan = cells.select(decode(column, OTHER_KEY).alias("value"))._jdf.queryExecution().analyzed().toString()
        assert plan.count("try_aes_decrypt") == 1
    plan = rotation.readable_grades(cells, keys)._jdf.queryExecution().analyzed().toString()
    assert plan.count("try_aes_decrypt") == len(keys)
