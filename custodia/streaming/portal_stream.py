"""The portal request log as a stream: ingestion and continuously applied writes.

The log lands as Parquet files in arrival order.  A stream over that folder
keeps no state: each micro-batch drops the calls that earlier batches have
written, looking only at calls in its own range of ``seq``.  A call is thus
taken once, however late it or a copy of it lands.

Rows with a NULL ``seq`` are heartbeats for windowed streams and are never
passed on.

Writers reuse the batch checks of :mod:`custodia.operators.writes` on each
micro-batch, against the record tables as they were when the stream started
(tables are never changed in place, so the files read at start stay valid).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import writes
from custodia.operators.ids import assign_dense_ids, max_id
from custodia.schemas import SCHEMAS
from custodia.sources import portal_log
from custodia.streaming.sinks import committed, read_output, write_batch


def log_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None
               ) -> DataFrame:
    """Stream the landing folder of the request log with its declared schema."""
    r = spark.readStream.schema(SCHEMAS["portal_requests"])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(landing)


def calls_in(stream: DataFrame) -> DataFrame:
    """The calls of a log stream, without heartbeats."""
    return stream.where(F.col("seq").isNotNull())


def new_calls(batch: DataFrame, root: str, output: str, batch_id: int) -> DataFrame:
    """One row per call of a micro-batch that no earlier batch has written to ``output``."""
    spark, calls = batch.sparkSession, batch.dropDuplicates(["seq"])
    written = read_output(spark, root, output, before=batch_id)
    if written is None:
        return calls
    span = batch.agg(F.min("seq").alias("low"), F.max("seq").alias("high")).first()
    if span.low is None:
        return calls
    return calls.join(written.where(F.col("seq").between(span.low, span.high)).select("seq"), "seq", "left_anti")


# ---------------------------------------------------------------- ingestion

def ingest_batch(root: str):
    """A ``foreachBatch`` function writing validated calls, typed commands and a quarantine."""
    outputs = ["calls"]

    def run(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if committed(spark, root, outputs, batch_id):
            return
        checked = portal_log.validated_calls(new_calls(df, root, "calls", batch_id))
        checked.persist()
        # Only operations present in this batch get a command folder; the list
        # is bounded by the number of known operations.
        present = [r.operation for r in checked.where(F.col("status") == "OK")
                   .select("operation").distinct().collect()]
        for op in (o for o in portal_log.BODY_FIELDS if o in present):
            write_batch(checked.where((F.col("status") == "OK") & (F.col("operation") == op))
                        .select("seq", "actor_user_id", "submitted_at", "received_at",
                                *portal_log.typed_fields(op)),
                        os.path.join(root, "commands"), op, batch_id)
        write_batch(checked.where(F.col("status") != "OK"), root, "quarantine", batch_id)
        write_batch(checked, root, "calls", batch_id)
        checked.unpersist()

    return run


def start_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True):
    """Start (or resume from ``checkpoint``) the ingestion stream into ``root``."""
    q = (calls_in(log_stream(spark, landing, files_per_batch))
         .writeStream.foreachBatch(ingest_batch(root))
         .option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q
    return q.start()


def ingested_calls(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, root, "calls").select(
        "seq", "operation", "actor_user_id", "submitted_at", "received_at", "status")


# ---------------------------------------------------------------- applied writes

def _high_water(spark: SparkSession, root: str, start_max: int, batch_id: int) -> int:
    """Largest id handed out so far: the start maximum or any committed batch's last id.

    Each batch records its high-water mark as one row under ``high_water``,
    so this reads one tiny file per earlier batch, not their outcomes.
    """
    marks = read_output(spark, root, "high_water", before=batch_id)
    if marks is None:
        return start_max
    v = marks.agg(F.max("last_id").alias("m")).collect()[0].m
    return max(start_max, int(v)) if v is not None else start_max


def applier_batch(root: str, check, id_col: str, outcome_cols, new_rows, table_name: str,
                  start_max: int):
    """A ``foreachBatch`` function checking calls, numbering accepted ones and appending rows.

    ``check(df)`` returns checked calls (with ``reject_reason`` and ``stamp``);
    ids continue after the highest id of earlier batches, so they are unique
    and above every id that existed at start, in arrival order across batches.
    """
    outputs = ["outcomes", table_name, "rejected", "high_water"]

    def run(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if committed(spark, root, outputs, batch_id):
            return
        calls = new_calls(df, root, "outcomes", batch_id).persist()
        checked = check(calls).persist()
        base = _high_water(spark, root, start_max, batch_id)
        ok = F.col("reject_reason").isNull()
        numbered = (assign_dense_ids(checked.where(ok), "seq", id_col, base)
                    .unionByName(checked.where(~ok).withColumn(id_col, F.lit(None).cast("bigint"))))
        numbered = numbered.persist()
        write_batch(new_rows(numbered), root, table_name, batch_id)
        write_batch(writes.rejected(outcome_cols(numbered)), root, "rejected", batch_id)
        write_batch(outcome_cols(numbered), root, "outcomes", batch_id)
        last = numbered.agg(F.max(id_col).alias("m")).collect()[0].m
        mark = spark.createDataFrame([(max(base, int(last)) if last is not None else base,)],
                                     "last_id long")
        write_batch(mark, root, "high_water", batch_id)
        numbered.unpersist()
        checked.unpersist()
        calls.unpersist()

    return run


def start_applier(spark: SparkSession, landing: str, root: str, checkpoint: str, operation: str,
                  batch_fn, files_per_batch: int | None = None):
    calls = calls_in(log_stream(spark, landing, files_per_batch))
    calls = calls.where(F.col("operation") == operation)
    return (calls.writeStream.foreachBatch(batch_fn)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def grade_entry_applier(tables, key: bytes | str, root: str):
    """The ``foreachBatch`` function of the grade entry stream over start-time ``tables``."""
    t = tables

    def check(df: DataFrame) -> DataFrame:
        return writes.check_grade_entries(df, t.user_accounts, t.proc_grants, t.student, t.course)

    return applier_batch(root, check, "grade_id", writes.grade_entry_outcomes,
                         lambda n: writes.new_grade_rows(n, key), "grades",
                         max_id(t.grades, "grade_id"))


def attendance_applier(tables, root: str):
    """The ``foreachBatch`` function of the attendance stream over start-time ``tables``."""
    t = tables

    def check(df: DataFrame) -> DataFrame:
        return writes.check_attendance_records(df, t.user_accounts, t.proc_grants, t.student,
                                               t.course, t.ta_course, t.enrollment)

    return applier_batch(root, check, "attendance_id", writes.attendance_outcomes,
                         writes.new_attendance_rows, "attendance",
                         max_id(t.attendance, "attendance_id"))


def applied_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_output(spark, root, "outcomes")
