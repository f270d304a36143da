"""Column helpers: AES cells, JSON body typing, Unicode trimming, dense ids."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from custodia.functions import crypto
from custodia.functions import jsonfields as J
from custodia.functions import text as T
from custodia.sources.portal_log import body_status
from tests.fixtures import OTHER_KEY, TEST_KEY


def test_round_trip_length_and_wrong_key(spark):
    values = ["", "a", "x" * 15, "y" * 16, "Zoë ŵ 𝄞", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    enc = df.select("v", crypto.encrypt(F.col("v"), TEST_KEY).alias("c"))
    rows = enc.select("v", "c", crypto.decrypt_text(F.col("c"), TEST_KEY).alias("back"),
                      crypto.decrypt_text(F.col("c"), OTHER_KEY).alias("wrong")).collect()
    for r in rows:
        if r.v is None:
            assert r.c is None and r.back is None
            continue
        n = len(r.v.encode("utf-8"))
        assert len(r.c) == 16 * (n // 16 + 1)
        assert r.back == r.v
        assert r.wrong is None or r.wrong != r.v
    # ECB: equal plaintexts give equal ciphertexts.
    same = spark.createDataFrame([("same",), ("same",)], "v string") \
        .select(crypto.encrypt(F.col("v"), TEST_KEY).alias("c")).distinct().count()
    assert same == 1


def test_typed_decryption(spark):
    df = spark.createDataFrame([("88.50",), ("12",), ("abc",), ("1.5e3",), (None,)], "v string")
    c = df.select(crypto.encrypt(F.col("v"), TEST_KEY).alias("c"))
    got = c.select(crypto.decrypt_decimal(F.col("c"), TEST_KEY).alias("d"),
                   crypto.decrypt_long(F.col("c"), TEST_KEY).alias("n")).collect()
    assert [r.d for r in got] == [Decimal("88.50"), Decimal("12.00"), None, None, None]
    assert [r.n for r in got] == [None, 12, None, None, None]


def test_dictionary_decoding_equals_row_decoding(spark):
    df = spark.range(200).select(F.col("id"), (F.col("id") % 7).cast("string").alias("v"))
    df = df.select("id", crypto.encrypt(F.col("v"), TEST_KEY).alias("c"))
    df = df.unionByName(spark.createDataFrame([(999, None)], "id long, c binary"))
    by_dict = crypto.decode_by_dictionary(df, "c", "p", crypto.decrypt_text, TEST_KEY)
    by_row = crypto.decode_by_dictionary(df, "c", "p", crypto.decrypt_text, TEST_KEY,
                                         max_entries=0)
    a = sorted((r.id, r.p) for r in by_dict.collect())
    b = sorted((r.id, r.p) for r in by_row.collect())
    assert a == b and len(a) == 201


def _fields(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    v = J.parse(F.col("body"))
    return df.select(
        "body", J.is_object(v).alias("obj"), J.int_field(v, "x").alias("i"),
        J.decimal_field(v, "x").alias("d"), J.bool_field(v, "x").alias("b"),
        J.string_field(v, "x").alias("s")).collect()


def test_json_types_are_strict(spark):
    rows = {r.body: r for r in _fields(spark, [
        '{"x": 3}', '{"x": 3.0}', '{"x": "3"}', '{"x": true}', '{"x": 1e2}', '{"x": null}',
        '{"y": 1}', '[1]', '{"x": 2.675}', '{"x": -2.675}', '{"x": 1000.00}', '{"x": 999.995}',
        '{"x": "abc"}', '{"x"', None])}
    assert rows['{"x": 3}'].i == 3 and rows['{"x": 3}'].d == Decimal("3.00")
    assert rows['{"x": 3.0}'].i is None and rows['{"x": 3.0}'].d == Decimal("3.00")
    assert rows['{"x": "3"}'].i is None and rows['{"x": "3"}'].d is None
    assert rows['{"x": "3"}'].s == "3"
    assert rows['{"x": true}'].i is None and rows['{"x": true}'].b is True
    assert rows['{"x": 1e2}'].i is None and rows['{"x": 1e2}'].d == Decimal("100.00")
    assert rows['{"x": null}'].i is None and rows['{"y": 1}'].i is None
    assert rows['[1]'].obj is False and rows['{"x"'].obj is False and rows[None].obj is False
    # Half away from zero, and values that do not fit decimal(5,2) are unset.
    assert rows['{"x": 2.675}'].d == Decimal("2.68")
    assert rows['{"x": -2.675}'].d == Decimal("-2.68")
    assert rows['{"x": 1000.00}'].d is None and rows['{"x": 999.995}'].d is None


def test_body_status(spark):
    cases = [
        ("insert_grade", '{"student_id": 1, "course_id": 2, "grade": 50}', "OK"),
        ("insert_grade", '{"student_id": 1, "course_id": 2, "grade": "50"}', "BAD_INPUT"),
        ("insert_grade", '{"student_id": 1, "grade": 50}', "BAD_INPUT"),
        ("insert_grade", '{"student_id": 1, "course_id": 2, "grade": 50, "extra": [1]}', "OK"),
        ("edit_my_profile", '{"full_name": "a", "email": "b"}', "OK"),
        ("edit_my_profile", '{"full_name": "a", "email": "b", "dob": null}', "OK"),
        ("edit_my_profile", '{"full_name": "a", "email": "b", "dob": 7}', "BAD_INPUT"),
        ("view_grades", "{}", "OK"),
        ("view_grades", "[]", "BAD_JSON"),
        ("view_grades", None, "BAD_JSON"),
        ("Insert_Grade", "{}", "UNKNOWN_OPERATION"),
        (None, "{}", "UNKNOWN_OPERATION"),
    ]
    df = spark.createDataFrame(cases, "op string, body string, want string")
    got = df.select("want", body_status(F.col("op"), J.parse(F.col("body"))).alias("s")).collect()
    assert [r.s for r in got] == [r.want for r in got]


def test_unicode_trim(spark):
    df = spark.createDataFrame([(" \t name　\n",), (" ",), ("a b",), (None,)],
                               "s string")
    got = [r.t for r in df.select(T.trim(F.col("s")).alias("t")).collect()]
    assert got == ["name", "", "a b", None]
