"""Account checks and login matching over decrypted credentials.

Usernames and passwords are decrypted once per account row, inside Spark, and
joined to the attempts on plaintext keys; passwords never appear in an output.
Many attempts against a few accounts (a guessing burst) make hot join keys;
adaptive execution splits them.  Picking one account per attempt is a
``min(struct(...))`` aggregate, which combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions import crypto
from custodia.functions import text as T

# Login tries roles in this order and takes the first that matches.
LOGIN_ROLE_ORDER = ["Admin", "Instructor", "TA", "Student"]


def credentials(users: DataFrame, key: bytes | str) -> DataFrame:
    """Accounts with decrypted ``username`` and ``password`` (NULL when unreadable)."""
    return users.select(
        "user_id", "role", "clearance_level",
        crypto.decrypt_text(F.col("username_enc"), key).alias("username"),
        crypto.decrypt_text(F.col("password_enc"), key).alias("password"))


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.dropDuplicates(["attempt_id"])


def verify_credentials(attempts: DataFrame, users: DataFrame, key: bytes | str) -> DataFrame:
    """Match attempts that name a role; at most one account (the lowest user_id) per attempt.

    The account's role and username must equal the attempt's exactly.  A
    Guest account matches when its password is empty or the attempt's is
    empty or NULL; other roles need equal passwords.
    """
    a = (distinct_attempts(attempts).where(F.col("role").isNotNull())
         .select("attempt_id", "role", "username", F.col("password").alias("given")))
    acc = credentials(users, key).where(F.col("username").isNotNull())
    j = a.join(acc, ["role", "username"])
    guest_ok = ((F.col("password") == "") | (F.col("given") == "") | F.col("given").isNull())
    ok = F.when(F.col("role") == "Guest", guest_ok).otherwise(F.col("password") == F.col("given"))
    best = (j.where(F.coalesce(ok, F.lit(False)))
            .groupBy("attempt_id")
            .agg(F.min(F.struct("user_id", "role", "clearance_level")).alias("m")))
    return best.select("attempt_id", "m.user_id", "m.role", "m.clearance_level")


def resolve_logins(attempts: DataFrame, users: DataFrame, key: bytes | str) -> DataFrame:
    """Resolve every attempt by username and password alone; roles tried in a fixed order.

    The username is trimmed, the password not; a blank username or an empty or
    NULL password resolves to nothing.  Among matching accounts the first role
    in Admin, Instructor, TA, Student wins, then the lowest user_id.  One row
    per attempt, with NULLs when nothing matches.
    """
    a = distinct_attempts(attempts).select(
        "attempt_id", T.trim(F.col("username")).alias("username"), "password")
    usable = a.where((F.col("username") != "") & F.col("password").isNotNull()
                     & (F.col("password") != ""))
    rank = F.array_position(F.array(*[F.lit(r) for r in LOGIN_ROLE_ORDER]), F.col("role"))
    acc = (credentials(users, key).where(F.col("role").isin(LOGIN_ROLE_ORDER))
           .withColumn("__rank", rank))
    best = (usable.join(acc, ["username", "password"])
            .groupBy("attempt_id")
            .agg(F.min(F.struct("__rank", "user_id", "role", "clearance_level")).alias("m")))
    return (a.select("attempt_id").join(best, "attempt_id", "left")
            .select("attempt_id", "m.user_id", "m.role", "m.clearance_level"))


def shared_usernames(users: DataFrame, key: bytes | str) -> DataFrame:
    """Decrypted usernames held by two or more accounts, compared exactly.

    Cells are deterministic under one key, so equal usernames have equal
    ciphertexts: accounts are grouped on the cell itself and only the shared
    groups are decrypted.  Cells that do not decrypt (another key) drop out.
    """
    shared = (users.where(F.col("username_enc").isNotNull())
              .groupBy("username_enc")
              .agg(F.count(F.lit(1)).alias("accounts"),
                   F.array_sort(F.collect_set("role")).alias("roles"),
                   F.min("user_id").alias("first_user_id"))
              .where(F.col("accounts") >= 2))
    return (shared.select(crypto.decrypt_text(F.col("username_enc"), key).alias("username"),
                          "accounts", "roles", "first_user_id")
            .where(F.col("username").isNotNull()))


def unlinked_accounts(users: DataFrame, student: DataFrame, instructor: DataFrame) -> DataFrame:
    """Student and Instructor accounts whose identity link is NULL or dangling."""
    st = student.select("student_id").distinct().withColumn("__s", F.lit(True))
    ins = instructor.select("instructor_id").distinct().withColumn("__i", F.lit(True))
    u = (users.where(F.col("role").isin("Student", "Instructor"))
         .select("user_id", "role", "student_id", "instructor_id")
         .join(st, "student_id", "left").join(ins, "instructor_id", "left"))
    is_s = F.col("role") == "Student"
    link = F.when(is_s, F.col("student_id")).otherwise(F.col("instructor_id"))
    found = F.when(is_s, F.col("__s")).otherwise(F.col("__i"))
    problem = (F.when(link.isNull(), F.lit("NOT_LINKED"))
               .when(found.isNull(), F.lit("LINK_MISSING")))
    return (u.select("user_id", "role", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def blank_password_accounts(users: DataFrame, key: bytes | str) -> DataFrame:
    """Accounts whose stored password is empty (EMPTY) or does not decrypt (UNREADABLE)."""
    pw = crypto.decrypt_text(F.col("password_enc"), key)
    issue = F.when(pw.isNull(), F.lit("UNREADABLE")).when(pw == "", F.lit("EMPTY"))
    return (users.select("user_id", "role", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


# Per-role profile defaults: (full name, mailbox before the domain).
PROFILE_DEFAULTS = {
    "Admin": ("Administrator", "admin"),
    "TA": ("Teaching Assistant", "ta"),
    "Instructor": ("Instructor", "instructor"),
}


def add_profile_columns(users: DataFrame) -> DataFrame:
    """Add ``full_name`` and ``email`` as NULL strings when the table predates them."""
    for c in ("full_name", "email"):
        if c not in users.columns:
            users = users.withColumn(c, F.lit(None).cast("string"))
    return users


def backfill_profiles(users: DataFrame, domain: str) -> DataFrame:
    """Fill NULL names and emails of Admin, TA and Instructor accounts with role defaults.

    Present values, blank ones included, stay; other roles are unchanged, so
    running it again on its output changes nothing.
    """
    u = add_profile_columns(users)
    name_default = None
    mail_default = None
    for role, (name, box) in PROFILE_DEFAULTS.items():
        cond = F.col("role") == role
        name_default = (F.when(cond, F.lit(name)) if name_default is None
                        else name_default.when(cond, F.lit(name)))
        mail_default = (F.when(cond, F.lit(f"{box}@{domain}")) if mail_default is None
                        else mail_default.when(cond, F.lit(f"{box}@{domain}")))
    return (u.withColumn("full_name", F.coalesce(F.col("full_name"), name_default))
            .withColumn("email", F.coalesce(F.col("email"), mail_default)))


def failed_logins(resolved: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attempts that resolved to no account, with the trimmed username and attempt time."""
    a = distinct_attempts(attempts).select(
        "attempt_id", "attempted_at", T.trim(F.col("username")).alias("username"))
    failed = resolved.where(F.col("user_id").isNull()).select("attempt_id")
    return a.join(failed, "attempt_id", "left_semi")


def login_failure_bursts(failed: DataFrame, window: str = "10 minutes",
                         threshold: int = 5) -> DataFrame:
    """(username, window_start, failures) with at least ``threshold`` failures per tumbling window."""
    w = F.window("attempted_at", window)
    return (failed.groupBy("username", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("failures"))
            .where(F.col("failures") >= threshold)
            .select("username", F.col("w.start").alias("window_start"), "failures"))
