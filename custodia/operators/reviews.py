"""Security reviews over the whole request and login logs.

They answer what an auditor asks afterwards: who holds rights that nobody uses,
who was probably guessed into, and which single grades the published averages
give away.  Usernames and passwords never appear in a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions import crypto
from custodia.functions import text as T
from custodia.functions.timefn import utc_instant
from custodia.operators.accounts import distinct_attempts, resolve_logins
from custodia.operators.aggregates import MIN_GROUP_ROWS
from custodia.operators.joins import bounded_broadcast
from custodia.operators.policy import with_actor
from custodia.sources.portal_log import distinct_calls


def access_review(users: DataFrame, grants: DataFrame, log: DataFrame, attempts: DataFrame,
                  key: bytes | str) -> DataFrame:
    """Per account: granted operations it never used, refused calls, last call and last login.

    ``authenticate`` counts as used when a login attempt resolves to the account.
    ``unused`` is sorted, and empty for an unknown or NULL role.
    """
    calls = (distinct_calls(log).where(F.col("actor_user_id").isNotNull())
             .select("actor_user_id", "operation", "received_at"))
    called = (with_actor(calls, users, grants).groupBy(F.col("actor_user_id").alias("user_id"))
              .agg(F.collect_set(F.when(F.col("allowed"), F.col("operation"))).alias("used"),
                   F.count_if(~F.col("allowed")).alias("refused"),
                   F.max("received_at").alias("last_call_at")))
    times = distinct_attempts(attempts).select("attempt_id", "attempted_at")
    signed_in = (resolve_logins(attempts, users, key).where(F.col("user_id").isNotNull())
                 .join(times, "attempt_id").groupBy("user_id")
                 .agg(F.max("attempted_at").alias("last_login_at"), F.lit(True).alias("signed_in")))
    granted = bounded_broadcast(grants.groupBy("role").agg(F.array_sort(F.collect_set("operation")).alias("granted")))
    none = F.array().cast("array<string>")
    used = F.concat(F.coalesce("used", none), F.when(F.col("signed_in"), F.array(F.lit("authenticate"))).otherwise(none))
    return (users.select("user_id", "role").join(granted, "role", "left")
            .join(called, "user_id", "left").join(signed_in, "user_id", "left")
            .select("user_id", "role", F.array_except(F.coalesce("granted", none), used).alias("unused"),
                    F.coalesce("refused", F.lit(0).cast("bigint")).alias("refused_calls"),
                    "last_call_at", "last_login_at"))


def guessed_logins(attempts: DataFrame, users: DataFrame, key: bytes | str, minutes: int = 10,
                   threshold: int = 5) -> DataFrame:
    """Successful logins with at least ``threshold`` failures on the same username just before.

    Failures count when they are earlier than the login by at most ``minutes``.
    A success looks twice at the running number of failures, at its own time and
    ``minutes`` earlier; the difference is its count.  Attempts are split into
    slots of ``minutes``, each with the failures of the slot before it, so an
    attack on one username spreads over many tasks and no frame is read twice.
    """
    span = minutes * 60_000_000
    tried = (distinct_attempts(attempts)
             .select("attempt_id", "attempted_at", T.trim(F.col("username")).alias("username"))
             .where((F.col("username") != "") & F.col("attempted_at").isNotNull())
             .join(resolve_logins(attempts, users, key), "attempt_id")
             .withColumn("at", F.unix_micros(utc_instant("attempted_at")))
             .withColumn("slot", F.col("at") - F.pmod("at", F.lit(span))))
    login = ["attempt_id", "user_id", "role", "attempted_at"]
    failures = tried.where(F.col("user_id").isNull()).select(
        "username", F.explode(F.array(F.col("slot"), F.col("slot") + span)).alias("slot"), "at",
        F.col("attempted_at").alias("failed_at"))
    looks = tried.where(F.col("user_id").isNotNull()).select(
        "username", "slot", F.explode(F.array(F.col("at"), F.col("at") - span)).alias("at"), *login)
    from_here_on = Window.partitionBy("username", "slot").orderBy(F.desc("at"))
    seen = failures.unionByName(looks, allowMissingColumns=True).select(
        *login, F.count("failed_at").over(from_here_on).alias("n"),
        F.min("failed_at").over(from_here_on).alias("first"))
    return (seen.where(F.col("attempt_id").isNotNull()).groupBy(*login)
            .agg((F.max("n") - F.min("n")).alias("failures"), F.min("first").alias("first_failure_at"))
            .where(F.col("failures") >= threshold))


def average_inference_audit(grades: DataFrame, key: bytes | str, min_rows: int = MIN_GROUP_ROWS) -> DataFrame:
    """Grades that two days' safe averages of their course give away.

    A course that already shows its average and gains exactly one row in a day
    reveals that row's grade.  Rows are first counted per course and day, so the
    running count covers days, not grades.  A grade that is NULL or unreadable
    is not listed, but counts as a row.
    """
    daily = (grades.where(F.col("date_entered").isNotNull())
             .groupBy("course_id", F.to_date("date_entered").alias("entered_on"))
             .agg(F.count("*").alias("n"), F.max(F.struct("grade_id", "student_id", "grade_enc")).alias("row")))
    earlier = Window.partitionBy("course_id").orderBy("entered_on").rowsBetween(Window.unboundedPreceding, -1)
    return (daily.withColumn("records_before", F.sum("n").over(earlier))
            .where((F.col("n") == 1) & (F.col("records_before") >= min_rows))
            .select("row.grade_id", "course_id", "row.student_id", "entered_on", "records_before",
                    crypto.decrypt_decimal(F.col("row.grade_enc"), key).alias("grade"))
            .where(F.col("grade").isNotNull()))
