"""The portal request log: one line per call, possibly delivered more than once.

A command is one distinct ``seq``; repeated deliveries of a seq are identical
copies and count once.  Deduplication is a ``dropDuplicates`` on ``seq``, which
Spark runs as a partial (map-side) aggregation followed by one shuffle on seq.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions import jsonfields as J
from custodia.schemas import BODY_FIELDS


def distinct_calls(log: DataFrame) -> DataFrame:
    """One row per seq."""
    return log.dropDuplicates(["seq"])


def commands(log: DataFrame, *operations: str) -> DataFrame:
    """Distinct-seq calls of the given operations (exact case), with the parsed body ``v``.

    ``stamp`` is when the command takes effect: the client's ``submitted_at``,
    or ``received_at`` when the client sent none.
    """
    calls = log.where(F.col("operation").isin(list(operations)))
    return (distinct_calls(calls)
            .withColumn("v", J.parse(F.col("body")))
            .withColumn("stamp", F.coalesce(F.col("submitted_at"), F.col("received_at"))))


def body_status(operation: Column, v: Column) -> Column:
    """Validate a body against its operation's field list.

    ``UNKNOWN_OPERATION`` for an operation not in the list (exact case);
    ``BAD_JSON`` when the body is NULL, not JSON or not an object; ``BAD_INPUT``
    when a required field is missing or null, or a present field has the
    wrong JSON type; else ``OK``.  Extra fields are ignored.
    """
    expr = F.lit("UNKNOWN_OPERATION")
    per_op = None
    for op, fields in BODY_FIELDS.items():
        bad = F.lit(False)
        for name, (kind, required) in fields.items():
            wrong_type = J.present(v, name) & ~J.typed_ok(v, name, kind)
            missing = J.absent_or_null(v, name) if required else F.lit(False)
            bad = bad | wrong_type | missing
        branch = F.when(bad, "BAD_INPUT").otherwise("OK")
        per_op = (F.when(operation == op, branch) if per_op is None
                  else per_op.when(operation == op, branch))
    known = operation.isin(list(BODY_FIELDS))
    return (F.when(~known | operation.isNull(), expr)
            .when(~J.is_object(v), "BAD_JSON")
            .otherwise(per_op))


def validated_calls(log: DataFrame) -> DataFrame:
    """One row per seq with the logged fields, the raw body and its ingestion ``status``."""
    calls = distinct_calls(log).withColumn("v", J.parse(F.col("body")))
    return calls.select("seq", "operation", "actor_user_id", "submitted_at", "received_at",
                        "body", body_status(F.col("operation"), F.col("v")).alias("status"))


def typed_fields(operation: str) -> list:
    """Typed columns of one operation's body fields (NULL where absent or null)."""
    v = J.parse(F.col("body"))
    cols = []
    for name, (kind, _required) in BODY_FIELDS[operation].items():
        if kind == "int":
            c = J.int_field(v, name)
        elif kind == "bool":
            c = J.bool_field(v, name)
        elif kind == "number":
            c = J.decimal_field(v, name, 5, 2)
        else:
            c = J.string_field(v, name)
        cols.append(c.alias(name))
    return cols


def write_ingested(checked: DataFrame, folder: str) -> None:
    """Write OK calls per operation with typed fields, and a quarantine of the rest.

    Outputs are keyed by seq and written in full each run, so rerunning on the
    same input writes the same rows.
    """
    ok = checked.where(F.col("status") == "OK")
    for op in BODY_FIELDS:
        rows = ok.where(F.col("operation") == op).select(
            "seq", "actor_user_id", "submitted_at", "received_at", *typed_fields(op))
        rows.write.mode("errorifexists").parquet(os.path.join(folder, "commands", op))
    (checked.where(F.col("status") != "OK")
     .select("seq", "operation", "actor_user_id", "submitted_at", "received_at", "body", "status")
     .write.mode("errorifexists").parquet(os.path.join(folder, "quarantine")))


def grade_entry_fields(log: DataFrame) -> DataFrame:
    """Grade entry bodies decoded into typed fields, with ``bad_input`` for wrong JSON types."""
    c = commands(log, "insert_grade")
    v = F.col("v")
    c = (c.withColumn("student_id", J.int_field(v, "student_id"))
         .withColumn("course_id", J.int_field(v, "course_id"))
         .withColumn("grade", J.decimal_field(v, "grade", 5, 2)))
    bad = (~J.is_object(v) | F.col("student_id").isNull() | F.col("course_id").isNull()
           | F.col("grade").isNull())
    return c.select("seq", "student_id", "course_id", "grade", bad.alias("bad_input"))
