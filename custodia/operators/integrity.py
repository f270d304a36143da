"""Integrity rules of the records schema, as jobs that report offending rows.

Parquet tables carry no constraints, so the declared rules (required fields,
length limits, value domains, keys, references, delete cascades) become
checks generated from :mod:`custodia.schemas`:

* row rules: one scan per table; each row yields an array of broken rule
  names, which is exploded (rows that break nothing yield nothing);
* unique keys: ``groupBy(key).count() > 1``, with map-side partial counts;
* references: the distinct values of all references are compared with the parent
  keys, and the few missing ones are written and joined back.  A hot value such
  as a mandatory course is combined before any row moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.runtime import materialize, new_run_folder
from custodia.schemas import (
    DOMAINS,
    MAX_LENGTH,
    NOT_NULL,
    RECORD_TABLES,
    REFERENCES,
    UNIQUE_KEYS,
    primary_key,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def broken_rules(table: str) -> Column:
    """The NOT NULL, length and domain rules that a row of ``table`` breaks."""
    checks = []
    for c in NOT_NULL.get(table, []):
        checks.append(F.when(F.col(c).isNull(), F.lit(f"{c}:not_null")))
    for c, n in MAX_LENGTH.get(table, {}).items():
        checks.append(F.when(F.length(F.col(c)) > n, F.lit(f"{c}:too_long")))
    for c, allowed in DOMAINS.get(table, {}).items():
        checks.append(F.when(~F.col(c).isin(allowed), F.lit(f"{c}:domain")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def row_rule_violations(table: str, df: DataFrame) -> DataFrame:
    """Rows of one table with the rules that they break: (table_name, key_value, rule)."""
    return (df.select(F.col(primary_key(table)).alias("key_value"), broken_rules(table).alias("__broken"))
            .where(F.size("__broken") > 0)
            .select(F.lit(table).alias("table_name"), "key_value",
                    F.explode("__broken").alias("rule")))


def check_row_rules(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([row_rule_violations(t, tables[t]) for t in RECORD_TABLES])


def key_violations(table: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """Values of a key held by more than one row; values with a NULL part are skipped."""
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    counts = (df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))
    return counts.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(cols)).alias("key_name"),
        F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
        "occurrences")


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t in RECORD_TABLES:
        parts.append(key_violations(t, tables[t], [primary_key(t)]))
        for cols in UNIQUE_KEYS.get(t, []):
            parts.append(key_violations(t, tables[t], cols))
    return _union(parts)


def _references(children: dict[str, DataFrame], references: list[tuple]) -> DataFrame:
    """One row per non-NULL reference of the child tables, with the parent table it names."""
    parts = []
    for child in dict.fromkeys(r[0] for r in references):
        cells = F.array(*[F.struct(F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"),
                                   F.col(column).alias("value"))
                          for table, column, parent, _ in references if table == child])
        parts.append(children[child].select(F.lit(child).alias("child_table"),
                                            F.col(primary_key(child)).alias("child_key"), F.inline(cells)))
    return _union(parts).where(F.col("value").isNotNull())


def missing_references(children: dict[str, DataFrame], parents: dict[str, DataFrame],
                       references: list[tuple] = REFERENCES) -> DataFrame:
    """Distinct ``parent_table``, ``value`` that child rows refer to and no parent row has."""
    keys = _union([parents[table].select(F.lit(table).alias("parent_table"), F.col(key).alias("value"))
                   for table, key in dict.fromkeys(r[2:] for r in references)])
    return (_references(children, references).select("parent_table", "value").distinct()
            .join(keys, ["parent_table", "value"], "left_anti"))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row."""
    spark = tables["student"].sparkSession
    missing = materialize(spark, missing_references(tables, tables), new_run_folder(spark, "missing-references"))
    return _references(tables, REFERENCES).join(missing, ["parent_table", "value"]).select(
        "child_table", "child_column", "child_key", F.col("value").alias("missing_value"))


def integrity_summary(row_rules: DataFrame, unique_keys: DataFrame,
                      foreign_keys: DataFrame) -> DataFrame:
    """Violations per (table, check), for tables with at least one."""
    parts = [
        row_rules.select("table_name", F.lit("row_rules").alias("check_name")),
        unique_keys.select("table_name", F.lit("unique_keys").alias("check_name")),
        foreign_keys.select(F.col("child_table").alias("table_name"),
                            F.lit("foreign_keys").alias("check_name")),
    ]
    return (_union(parts).groupBy("table_name", "check_name")
            .agg(F.count(F.lit(1)).alias("violations")))


def audit_rows(row_rules: DataFrame, unique_keys: DataFrame,
               foreign_keys: DataFrame) -> DataFrame:
    """Every violation of the three checks in one table, for the audit folder."""
    s = "string"
    return _union([
        row_rules.select("table_name", F.lit("row_rules").alias("check_name"),
                         F.col("key_value").cast(s).alias("key_value"),
                         F.col("rule").alias("detail")),
        unique_keys.select("table_name", F.lit("unique_keys").alias("check_name"),
                           "key_value",
                           F.concat(F.col("key_name"), F.lit(" x"),
                                    F.col("occurrences").cast(s)).alias("detail")),
        foreign_keys.select(F.col("child_table").alias("table_name"),
                            F.lit("foreign_keys").alias("check_name"),
                            F.col("child_key").cast(s).alias("key_value"),
                            F.concat(F.col("child_column"), F.lit("="),
                                     F.col("missing_value").cast(s)).alias("detail")),
    ])


def purge_outcomes(targets: DataFrame, student: DataFrame, users: DataFrame) -> DataFrame:
    """NOT_FOUND, BLOCKED or DELETED for every distinct student to delete.

    Account links do not cascade, so a linked student is BLOCKED and nothing
    of it changes.
    """
    t = targets.select("student_id").where(F.col("student_id").isNotNull()).distinct()
    exists = student.select("student_id").distinct().withColumn("__exists", F.lit(True))
    linked = (users.select("student_id").where(F.col("student_id").isNotNull()).distinct()
              .withColumn("__linked", F.lit(True)))
    outcome = (F.when(F.col("__exists").isNull(), F.lit("NOT_FOUND"))
               .when(F.col("__linked").isNotNull(), F.lit("BLOCKED"))
               .otherwise(F.lit("DELETED")))
    return (t.join(exists, "student_id", "left").join(linked, "student_id", "left")
            .select("student_id", outcome.alias("outcome")))


def with_removed_rows(outcomes: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """The outcomes with the number of child rows that go with each student, one column per child.

    Pass written outcomes: Spark then knows how few they are and filters the
    child tables without a shuffle.
    """
    deleted = outcomes.where(F.col("outcome") == "DELETED").select("student_id")
    for name, child in children.items():
        removed = (child.join(deleted, "student_id", "left_semi").groupBy("student_id")
                   .agg(F.count(F.lit(1)).alias(name)))
        outcomes = (outcomes.join(removed, "student_id", "left")
                    .withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint"))))
    return outcomes


def attendance_without_enrollment(attendance: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Attendance rows whose (student, course) has no enrollment row.

    New records require enrollment, so such rows come from older loads or
    later changes and are worth an auditor's look.
    """
    pairs = enrollment.select("student_id", "course_id")
    return (attendance.select("attendance_id", "student_id", "course_id")
            .join(pairs, ["student_id", "course_id"], "left_anti")
            .select("attendance_id", "student_id", "course_id"))


def stale_ta_assignments(ta_course: DataFrame, users: DataFrame) -> DataFrame:
    """TA assignments whose account is missing or no longer holds the TA role.

    Such rows grant nothing (scope checks require the TA role) but linger in
    the assignment table.  ``problem`` is UNKNOWN_USER or NOT_A_TA; the
    account's current role is shown.
    """
    roles = users.select(F.col("user_id").alias("ta_user_id"), "role",
                         F.lit(True).alias("__known"))
    j = ta_course.select("assignment_id", "ta_user_id", "course_id").join(
        roles, "ta_user_id", "left")
    problem = (F.when(F.col("__known").isNull(), F.lit("UNKNOWN_USER"))
               .when(F.coalesce(F.col("role") != "TA", F.lit(True)), F.lit("NOT_A_TA")))
    return (j.select("assignment_id", "ta_user_id", "course_id", "role",
                     problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def publication_anomalies(grades: DataFrame) -> DataFrame:
    """Grade rows whose publication date disagrees with the published flag.

    PUBLISHED_WITHOUT_DATE: published with no date; UNPUBLISHED_WITH_DATE:
    unpublished yet dated; PUBLISHED_BEFORE_ENTERED: dated before entry.
    """
    issue = (F.when(F.col("is_published") & F.col("published_date").isNull(),
                    F.lit("PUBLISHED_WITHOUT_DATE"))
             .when(~F.col("is_published") & F.col("published_date").isNotNull(),
                   F.lit("UNPUBLISHED_WITH_DATE"))
             .when(F.col("published_date") < F.col("date_entered"),
                   F.lit("PUBLISHED_BEFORE_ENTERED")))
    return (grades.select("grade_id", "is_published", "date_entered", "published_date",
                          issue.alias("issue"))
            .where(F.col("issue").isNotNull()))
