"""Role requests and the decisions on them, where decided roles govern later calls."""

from __future__ import annotations

import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import writes
from custodia.operators.history import SINCE, versions
from custodia.operators.ids import max_id
from custodia.runtime import materialize


def settle_roles(spark: SparkSession, accounts: DataFrame, requests: DataFrame, grants: DataFrame, log: DataFrame,
                 folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Role requests, their decisions, and the accounts with the roles that follow from them.

    Who may ask or decide depends on roles that earlier decisions gave.  The
    calls are therefore checked again with the roles found last, until these
    stay the same.  A call depends on earlier calls only, so every pass settles
    at least the next promotion that others depend on, and the end result is the
    one of a call-by-call replay.  The number of passes follows the longest
    chain of such promotions, not the number of calls.
    """
    changes = spark.createDataFrame([], "seq long, user_id long, role string")
    last_id = max_id(requests, "request_id")
    for n in count():
        def save(name: str, df: DataFrame) -> DataFrame:
            return materialize(spark, df, os.path.join(folder, f"roles-{n}", name))

        users = save("accounts", versions(accounts, "user_id", "role", changes))
        checked = save("checked", writes.check_role_requests(log, users, grants))
        asked = save("requests", writes.number_accepted(checked, "request_id", last_id))
        opened = asked.where(F.col("reject_reason").isNull()).select(
            "request_id", "user_id", "requested_role", F.lit("Pending").alias("status"),
            F.col("seq").alias(SINCE))
        known = opened.unionByName(
            requests.select("request_id", "user_id", "requested_role", "status"),
            allowMissingColumns=True)
        decided = save("decisions", writes.decide_role_requests(log, users, grants, known))
        found = decided.where(F.col("user_id").isNotNull()).select(
            "seq", "user_id", F.col("new_role").alias("role"))
        differing = (found.unionByName(changes).groupBy("seq", "user_id", "role").count()
                     .where(F.col("count") != 2))
        if differing.isEmpty():
            return asked, decided, users
        changes = found
