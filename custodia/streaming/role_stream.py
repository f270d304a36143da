"""Role requests and decisions as a stream: a role that one call gives governs the calls after it.

Calls count in the order in which they were received, at equal times by seq.
The stream keeps the accounts and role requests as keyed tables.  Every
micro-batch starts from the version that the batch before it left and writes
the next, so a batch that is tried again gives the same result once.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import writes
from custodia.operators.ids import rank_in_groups
from custodia.operators.role_changes import settle_roles
from custodia.runtime import materialize, new_run_folder
from custodia.sources import keyed_tables
from custodia.sources.tables import Tables
from custodia.streaming.portal_stream import calls_in, log_stream, new_calls
from custodia.streaming.sinks import committed, read_output, write_batch

OPERATIONS = ["request_role", "approve_role_request", "deny_role_request"]
STATE = ("user_accounts", "role_requests")


def prepare(tables: Tables, root: str, parts: int = keyed_tables.PARTS) -> None:
    """Write the accounts and role requests from which a new stream into ``root`` starts."""
    for name in STATE:
        keyed_tables.create(tables.get(name), name, os.path.join(root, name), parts)


def current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The accounts or role requests as the stream left them."""
    return keyed_tables.read(spark, name, os.path.join(root, name))


def in_arrival_order(calls: DataFrame) -> DataFrame:
    """The calls with their place in the batch as ``seq``; their own seq becomes ``call_seq``."""
    timed = calls.withColumn("minute", F.substring(F.col("received_at").cast("string"), 1, 16))
    ranked = rank_in_groups(timed, ["minute"], ["received_at", "seq"], "place", 0)
    return ranked.drop("minute").withColumnsRenamed({"seq": "call_seq", "place": "seq"})


def apply_batch(grants: DataFrame, root: str, df: DataFrame, batch_id: int) -> None:
    """Check and apply the role calls of one micro-batch."""
    spark = df.sparkSession
    if committed(spark, root, ["outcomes"], batch_id):
        return
    work = new_run_folder(spark, "role_changes")
    calls = materialize(spark, in_arrival_order(new_calls(df, root, "outcomes", batch_id)), os.path.join(work, "calls"))
    if calls.isEmpty():
        return
    version = batch_id + 1
    users, requests = (keyed_tables.read(spark, name, os.path.join(root, name), before=version) for name in STATE)
    # Only the roles of calling accounts decide anything within the batch.
    callers = users.join(calls.select(F.col("actor_user_id").alias("user_id")).distinct(), "user_id", "left_semi")
    asked, decided, _ = settle_roles(spark, callers, requests, grants, calls, work)

    added = writes.new_request_rows(asked)
    keyed_tables.update(
        "role_requests", os.path.join(root, "role_requests"),
        added.select("request_id").unionByName(decided.where(F.col("reject_reason").isNull()).select("request_id")),
        lambda rows: writes.apply_decisions(rows.unionByName(added), users, decided)["role_requests"], version)
    keyed_tables.update(
        "user_accounts", os.path.join(root, "user_accounts"), decided.where("final").select("user_id"),
        lambda rows: writes.apply_decisions(requests, rows, decided)["user_accounts"], version)

    outcomes = (asked.select("seq", F.lit("request_role").alias("operation"), "reject_reason", "request_id")
                .unionByName(decided.select("seq", "operation", "reject_reason", "request_id"))
                .join(calls.select("seq", "call_seq"), "seq").drop("seq").withColumnRenamed("call_seq", "seq")
                .select("seq", "operation", "reject_reason", "request_id"))
    write_batch(writes.rejected(outcomes), root, "rejected", batch_id)
    write_batch(outcomes, root, "outcomes", batch_id)


def start(spark: SparkSession, landing: str, root: str, checkpoint: str, grants: DataFrame,
          files_per_batch: int | None = None):
    """Start the stream, or resume it from ``checkpoint``, over all calls that have landed."""
    calls = calls_in(log_stream(spark, landing, files_per_batch)).where(F.col("operation").isin(OPERATIONS))
    return (calls.writeStream.foreachBatch(partial(apply_batch, grants, root))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per call so far: seq, operation, reject_reason, request_id."""
    return read_output(spark, root, "outcomes")
