"""Jobs without a SQL statement: approximate answers within their bounds, exact round trips."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from custodia.functions import crypto
from custodia.plans import jobs
from tests.compare import run_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_attendees_within_five_percent(spark, root):
    exact = dict(run_sql(root, "SELECT course_id, count(DISTINCT student_id) FROM attendance "
                               "GROUP BY course_id")[1])
    got = {r.course_id: r.approx_students
           for r in jobs.approx_distinct_attendees(spark, root).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n, (c, got[c], n)


def test_grade_quantiles_have_ranks_within_one_percent(spark, root):
    key = jobs.table_key(spark)
    q = jobs.approx_grade_quantiles(spark, root)
    grades = spark.read.parquet(os.path.join(root, "grades.parquet")).select(
        "course_id", crypto.decrypt_decimal(F.col("grade_enc"), key).cast("double").alias("g")
    ).where(F.col("g").isNotNull())
    for col, p in (("p50", 0.5), ("p90", 0.9)):
        ranks = (grades.join(q.select("course_id", F.col(col).alias("v")), "course_id")
                 .groupBy("course_id").agg(
                     F.count(F.lit(1)).alias("n"),
                     F.sum((F.col("g") < F.col("v")).cast("int")).alias("below"),
                     F.sum((F.col("g") <= F.col("v")).cast("int")).alias("upto"),
                     F.sum((F.col("g") == F.col("v")).cast("int")).alias("hits")))
        for r in ranks.collect():
            target = p * r.n
            assert r.hits > 0
            assert r.below - 0.01 * r.n - 1 <= target <= r.upto + 0.01 * r.n, (col, r)


def test_encrypt_then_decrypt_gives_the_columns_back(spark, root):
    key = jobs.table_key(spark)
    enc = jobs.encrypt_columns(spark, root)
    back = enc.select("student_id",
                      crypto.decrypt_text(F.col("full_name_enc"), key).alias("full_name"),
                      crypto.decrypt_text(F.col("email_enc"), key).alias("email"))
    src = spark.read.parquet(os.path.join(root, "student.parquet")).select(
        "student_id", "full_name", "email")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
    lengths = enc.select(F.length("full_name_enc").alias("n"),
                         F.octet_length(F.col("full_name_enc")).alias("b")).collect()
    assert all(r.n % 16 == 0 for r in lengths if r.n is not None)


def test_rotation_keeps_plaintexts_and_flags_unreadable_cells(spark, root):
    key = jobs.table_key(spark)
    k2 = crypto.key_bytes(jobs.ROTATION_KEY_HEX)
    old = spark.read.parquet(os.path.join(root, "grades.parquet")).select(
        "grade_id", crypto.decrypt_text(F.col("grade_enc"), key).alias("g1"),
        crypto.decrypt_text(F.col("student_id_enc"), key).alias("s1"),
        F.col("grade_enc").alias("raw_g"))
    new = jobs.rotate_key(spark, root).select(
        "grade_id", "unreadable", F.col("grade_enc").alias("new_g"),
        crypto.decrypt_text(F.col("grade_enc"), k2).alias("g2"),
        crypto.decrypt_text(F.col("student_id_enc"), k2).alias("s2"))
    for r in old.join(new, "grade_id").collect():
        if r.g1 is not None:
            assert r.g2 == r.g1
        elif r.raw_g is not None:
            assert r.unreadable and bytes(r.new_g) == bytes(r.raw_g)
        if r.s1 is not None:
            assert r.s2 == r.s1


def test_json_export_parses_back_to_the_listing(spark, root):
    rows = jobs.export_json(spark, root).collect()
    src = {r.course_id: r for r in
           spark.read.parquet(os.path.join(root, "course.parquet")).collect()}
    assert len(rows) == len(src)
    for r in rows:
        obj = json.loads(r.json)
        assert list(obj) == ["course_id", "course_name", "public_info"]
        c = src[r.course_id]
        assert (obj["course_id"], obj["course_name"], obj["public_info"]) == (
            c.course_id, c.course_name, c.public_info)


def test_decrypted_id_copies_match(spark, root):
    rows = jobs.decrypt_columns(spark, root).collect()
    assert all(r.id_matches in (True, None) for r in rows)
    assert sum(1 for r in rows if r.id_matches) > 0.9 * len(rows)


def test_shared_usernames_equal_grouping_after_decryption(spark, root):
    from custodia.operators import accounts

    key = jobs.table_key(spark)
    users = spark.read.parquet(os.path.join(root, "user_accounts.parquet"))
    c = accounts.credentials(users, key).where(F.col("username").isNotNull())
    brute = c.groupBy("username").agg(
        F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_set("role")).alias("roles"),
        F.min("user_id").alias("first_user_id")).where(F.col("accounts") >= 2)
    got = sorted(tuple(r) for r in jobs.shared_usernames(spark, root).collect())
    assert got == sorted(tuple(r) for r in brute.collect()) and got
