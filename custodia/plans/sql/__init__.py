"""Reference SQL (DuckDB dialect) stating what registered jobs return.

Each ``NAME.sql`` file computes the result of the job of that name over the
tables registered as views under their table names.  Tests compare the jobs
with these statements; the jobs themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Every statement in this folder, by job name, plus those composed from them."""
    out = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    out["rejection_summary"] = rejection_summary_sql(out)
    out["load_daily_entries"] = daily_entries_sql(out)
    return out


# Write operations and the statements that give one outcome row per call.
_OUTCOME_STATEMENTS = {
    "insert_grade": "insert_grades",
    "set_grade_published": "publish_grades",
    "record_attendance": "record_attendance",
    "request_role": "submit_role_requests",
    "approve_role_request": "approve_role_requests",
    "deny_role_request": "deny_role_requests",
    "edit_student_profile": "edit_student_profiles",
    "edit_my_profile": "edit_own_profiles",
}

_RECLASSIFY_OUTCOMES = """
  SELECT CASE WHEN student_id IS NULL OR clearance_level IS NULL THEN 'BAD_INPUT'
              WHEN student_id NOT IN (SELECT student_id FROM student) THEN 'STUDENT_NOT_FOUND'
         END AS reject_reason
  FROM (
    SELECT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.student_id') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract_string(body, '$.student_id') AS BIGINT) END AS student_id,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.clearance_level') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(body, '$.clearance_level') AS INTEGER)
           END AS clearance_level
    FROM (SELECT DISTINCT seq, body FROM portal_requests
          WHERE operation = 'reclassify_student') c
  ) p
"""


def rejection_summary_sql(statements: dict[str, str]) -> str:
    """Outcome counts per write operation, from the per-operation statements."""
    parts = [f"SELECT '{op}' AS operation, reject_reason FROM (\n{statements[name]}\n) q"
             for op, name in _OUTCOME_STATEMENTS.items()]
    parts.append(f"SELECT 'reclassify_student' AS operation, reject_reason FROM ("
                 f"{_RECLASSIFY_OUTCOMES}) r")
    body = "\nUNION ALL\n".join(parts)
    return ("SELECT operation, coalesce(reject_reason, 'ACCEPTED') AS outcome, "
            f"count(*) AS commands FROM (\n{body}\n) o GROUP BY ALL")


def daily_entries_sql(statements: dict[str, str]) -> str:
    """The live tables after all days, from the statements of the three jobs that add rows."""
    parts = []
    for table, key, name in (("grades", "grade_id", "insert_grades"),
                             ("attendance", "attendance_id", "record_attendance"),
                             ("role_requests", "request_id", "submit_role_requests")):
        parts.append(f"""
SELECT '{table}' AS table_name, {key} AS row_id, NULL::BIGINT AS seq, NULL::DATE AS loaded_on FROM {table}
UNION ALL
SELECT '{table}', (SELECT coalesce(max({key}), 0) FROM {table}) + row_number() OVER (ORDER BY day, seq), seq, day
FROM ({statements[name]}) accepted JOIN (
    SELECT DISTINCT seq, CAST(received_at AS DATE) AS day FROM portal_requests) days USING (seq)
WHERE reject_reason IS NULL""")
    return "\nUNION ALL\n".join(parts)
