"""Principals, the role-operation grant table and the checks every call starts with.

A principal is an account's ``(user_id, role, clearance_level, student_id,
instructor_id)`` as stored in ``user_accounts``.  Roles and levels are never
taken from the caller: a missing account or a NULL role is denied, as is a
(role, operation) pair absent from the grant table.

Reads take one principal and fail with :class:`AccessDenied` before any fact
table is scanned.  Writes take a whole log of calls and label each one, which
turns millions of point lookups into one join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.errors import AccessDenied
from custodia.operators.history import bounds, left_lookup
from custodia.operators.joins import bounded_broadcast



@dataclass(frozen=True)
class Principal:
    user_id: int | None
    role: str | None
    clearance_level: int | None
    student_id: int | None
    instructor_id: int | None


def lookup_principal(users: DataFrame, who: int | None) -> Principal | None:
    """The account ``who``, or None.  A point lookup: at most one row reaches the driver."""
    if who is None:
        return None
    rows = (users.where(F.col("user_id") == F.lit(who).cast("bigint"))
            .select("user_id", "role", "clearance_level", "student_id", "instructor_id")
            .orderBy("user_id")
            .limit(1)
            .collect())
    if not rows:
        return None
    r = rows[0]
    return Principal(r.user_id, r.role, r.clearance_level, r.student_id, r.instructor_id)


def is_granted(grants: DataFrame, role: str | None, operation: str) -> bool:
    if role is None:
        return False
    hit = (grants.where((F.col("role") == role) & (F.col("operation") == operation))
           .limit(1).collect())
    return bool(hit)


def require(users: DataFrame, grants: DataFrame, who: int | None, operation: str,
            roles: list[str] | None = None) -> Principal:
    """The principal ``who``, if its role may run ``operation``; else raise ROLE_DENIED.

    ``roles`` narrows the allowed roles further, for reads whose branches are
    role-specific (the staff listing of grades is for Admins and Instructors).
    """
    p = lookup_principal(users, who)
    if p is None or p.role is None:
        raise AccessDenied("ROLE_DENIED", f"no account or role for user {who}")
    if roles is not None and p.role not in roles:
        raise AccessDenied("ROLE_DENIED", f"role {p.role!r} may not {operation}")
    if not is_granted(grants, p.role, operation):
        raise AccessDenied("ROLE_DENIED", f"role {p.role!r} is not granted {operation}")
    if p.role == "Admin" and operation == "request_role":
        raise AccessDenied("ROLE_DENIED", "Admins do not request roles")
    return p


def grant_table(grants: DataFrame) -> DataFrame:
    """Distinct (role, operation) pairs marked ``granted``, broadcast when provably small."""
    g = grants.select("role", "operation").dropDuplicates().withColumn("granted", F.lit(True))
    return bounded_broadcast(g)


def with_actor(calls: DataFrame, users: DataFrame, grants: DataFrame,
               operation_col: str = "operation") -> DataFrame:
    """Add the actor's stored identity and an ``allowed`` flag to each call.

    Adds ``actor_role``, ``actor_clearance``, ``actor_student_id``,
    ``actor_instructor_id``, ``actor_known`` and ``allowed``.  ``allowed`` is
    true exactly when the actor has an account with a non-NULL role whose
    (role, operation) pair is granted, except that Admins may not request roles.
    ``users`` may be a history; then each call sees the account as of its seq.
    """
    # Accounts are first cut down to the distinct actors of these calls.  That
    # side is small whenever few accounts make many calls, so adaptive
    # execution broadcasts it at run time and a hot actor's calls are never
    # gathered into one task; otherwise the join is a plain shuffle join.
    present = (calls.select("actor_user_id").where(F.col("actor_user_id").isNotNull())
               .distinct())
    actors = users.join(present.select(F.col("actor_user_id").alias("user_id")), "user_id",
                        "left_semi").select(
        F.col("user_id").alias("actor_user_id"),
        F.col("role").alias("actor_role"),
        F.col("clearance_level").alias("actor_clearance"),
        F.col("student_id").alias("actor_student_id"),
        F.col("instructor_id").alias("actor_instructor_id"),
        F.lit(True).alias("actor_known"),
        *bounds(users),
    )
    g = grant_table(grants).select(
        F.col("role").alias("actor_role"), F.col("operation").alias(operation_col), "granted")
    out = (left_lookup(calls, actors, ["actor_user_id"])
           .join(g, ["actor_role", operation_col], "left"))
    allowed = (F.coalesce(F.col("actor_known"), F.lit(False))
               & F.col("actor_role").isNotNull()
               & F.coalesce(F.col("granted"), F.lit(False))
               & ~((F.col("actor_role") == "Admin") & (F.col(operation_col) == "request_role")))
    return (out.withColumn("allowed", allowed)
            .withColumn("actor_known", F.coalesce(F.col("actor_known"), F.lit(False)))
            .drop("granted"))


def authorize_requests(log: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """Label every distinct logged call allowed or denied by the grant table.

    Columns: seq, actor_user_id, operation, role, allowed, reject_reason.
    """
    calls = log.dropDuplicates(["seq"]).select("seq", "actor_user_id", "operation")
    out = with_actor(calls, users, grants)
    return out.select(
        "seq", "actor_user_id", "operation",
        F.col("actor_role").alias("role"),
        "allowed",
        F.when(~F.col("allowed"), F.lit("ROLE_DENIED")).alias("reject_reason"),
    )


def first_account(users: DataFrame, role: str, linked: str | None = None) -> int | None:
    """The lowest user_id holding ``role`` (and, if given, a non-NULL ``linked`` column).

    Used to pick a representative principal for scheduled reports.
    """
    q = users.where(F.col("role") == role)
    if linked:
        q = q.where(F.col(linked).isNotNull())
    row = q.agg(F.min("user_id").alias("u")).collect()[0]
    return row.u
