"""Schemas, keys, references and row rules of the student-records tables.

Everything the integrity checks and typed reads need is declared here as data,
so that checks are generated from one place instead of being written per table.
Timestamps are UTC wall-clock values without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


L, I, S, B, BIN, D, TS = (
    LongType(),
    IntegerType(),
    StringType(),
    BooleanType(),
    BinaryType(),
    DateType(),
    TimestampNTZType(),
)

SCHEMAS: dict[str, StructType] = {
    "student": _schema(
        ("student_id", L), ("student_id_enc", BIN), ("full_name", S), ("email", S),
        ("phone_enc", BIN), ("dob", D), ("department", S), ("clearance_level", I),
    ),
    "instructor": _schema(
        ("instructor_id", L), ("full_name", S), ("email", S), ("clearance_level", I),
    ),
    "course": _schema(
        ("course_id", L), ("course_name", S), ("description", S), ("public_info", S),
        ("instructor_id", L),
    ),
    "enrollment": _schema(
        ("enrollment_id", L), ("student_id", L), ("course_id", L), ("enroll_date", TS),
    ),
    "user_accounts": _schema(
        ("user_id", L), ("username_enc", BIN), ("password_enc", BIN), ("role", S),
        ("clearance_level", I), ("student_id", L), ("instructor_id", L),
        ("full_name", S), ("email", S),
    ),
    "ta_course": _schema(
        ("assignment_id", L), ("ta_user_id", L), ("course_id", L), ("assign_date", TS),
    ),
    "grades": _schema(
        ("grade_id", L), ("student_id_enc", BIN), ("student_id", L), ("course_id", L),
        ("grade_enc", BIN), ("is_published", B), ("date_entered", TS), ("published_date", TS),
    ),
    "attendance": _schema(
        ("attendance_id", L), ("student_id", L), ("course_id", L), ("status", B),
        ("date_recorded", TS), ("recorded_by_user_id", L),
    ),
    "role_requests": _schema(
        ("request_id", L), ("user_id", L), ("current_role", S), ("requested_role", S),
        ("reason", S), ("status", S), ("request_date", TS),
    ),
    "proc_grants": _schema(("role", S), ("operation", S)),
    "removal_orders": _schema(
        ("order_id", L), ("course_id", L), ("user_id", L), ("student_id", L), ("instructor_id", L),
    ),
    "portal_requests": _schema(
        ("seq", L), ("submitted_at", TS), ("received_at", TS), ("actor_user_id", L),
        ("operation", S), ("body", S),
    ),
    "login_attempts": _schema(
        ("attempt_id", L), ("attempted_at", TS), ("role", S), ("username", S), ("password", S),
    ),
}
# Calls and attempts that were logged apart, with the same columns.
SCHEMAS["followup_requests"] = SCHEMAS["portal_requests"]
SCHEMAS["followup_logins"] = SCHEMAS["login_attempts"]

# The nine record tables that the integrity checks cover, in schema order.
RECORD_TABLES = [
    "student", "instructor", "course", "enrollment", "user_accounts",
    "ta_course", "grades", "attendance", "role_requests",
]

# The five account roles, exact case.
ROLES = ["Admin", "Instructor", "TA", "Student", "Guest"]

# The three states of a role upgrade request, exact case.
REQUEST_STATUSES = ["Pending", "Approved", "Denied"]


def primary_key(table: str) -> str:
    """The first column of a table is its primary key."""
    return SCHEMAS[table].fields[0].name


# Composite unique keys besides the primary keys.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "enrollment": [["student_id", "course_id"]],
    "ta_course": [["ta_user_id", "course_id"]],
}

# (child table, child column, parent table, parent column): the thirteen references.
REFERENCES: list[tuple[str, str, str, str]] = [
    ("course", "instructor_id", "instructor", "instructor_id"),
    ("user_accounts", "instructor_id", "instructor", "instructor_id"),
    ("enrollment", "student_id", "student", "student_id"),
    ("grades", "student_id", "student", "student_id"),
    ("attendance", "student_id", "student", "student_id"),
    ("user_accounts", "student_id", "student", "student_id"),
    ("enrollment", "course_id", "course", "course_id"),
    ("ta_course", "course_id", "course", "course_id"),
    ("grades", "course_id", "course", "course_id"),
    ("attendance", "course_id", "course", "course_id"),
    ("ta_course", "ta_user_id", "user_accounts", "user_id"),
    ("attendance", "recorded_by_user_id", "user_accounts", "user_id"),
    ("role_requests", "user_id", "user_accounts", "user_id"),
]

# References whose parent row deletion removes the child rows; the others block it.
CASCADING_REFERENCES = {
    ("enrollment", "student_id"), ("enrollment", "course_id"),
    ("ta_course", "ta_user_id"), ("ta_course", "course_id"),
    ("grades", "student_id"), ("grades", "course_id"),
    ("attendance", "student_id"), ("attendance", "course_id"),
    ("role_requests", "user_id"),
}

# Required (NOT NULL) columns per table, beyond the primary key.
NOT_NULL: dict[str, list[str]] = {
    "student": ["full_name", "email", "clearance_level"],
    "instructor": ["full_name", "email", "clearance_level"],
    "course": ["course_name"],
    "enrollment": ["student_id", "course_id", "enroll_date"],
    "user_accounts": ["username_enc", "password_enc", "role", "clearance_level"],
    "ta_course": ["ta_user_id", "course_id", "assign_date"],
    "grades": ["student_id_enc", "student_id", "course_id", "is_published", "date_entered"],
    "attendance": ["student_id", "course_id", "status", "date_recorded"],
    "role_requests": [
        "request_id", "user_id", "current_role", "requested_role", "reason", "status",
        "request_date",
    ],
}

# Length limits in characters: NVARCHAR(n) columns.
MAX_LENGTH: dict[str, dict[str, int]] = {
    "student": {"full_name": 100, "email": 100, "department": 100},
    "instructor": {"full_name": 100, "email": 100},
    "user_accounts": {"full_name": 100, "email": 100, "role": 50},
    "course": {"course_name": 100},
    "role_requests": {"current_role": 50, "requested_role": 50, "reason": 255, "status": 20},
}

# Value domains, exact case.
DOMAINS: dict[str, dict[str, list[str]]] = {
    "user_accounts": {"role": ROLES},
    "role_requests": {"status": REQUEST_STATUSES},
}

# Column defaults applied by bulk loads when a value is omitted.
# "now" means the load time supplied by the caller.
DEFAULTS: dict[str, dict[str, object]] = {
    "enrollment": {"enroll_date": "now"},
    "ta_course": {"assign_date": "now"},
    "grades": {"is_published": False, "date_entered": "now"},
    "attendance": {"date_recorded": "now"},
    "role_requests": {"status": "Pending", "request_date": "now"},
}

# Fields of each portal operation's JSON body: name -> (kind, required).
# Kinds: int (JSON integer), bool (JSON boolean), number (any JSON number), str (JSON string).
BODY_FIELDS: dict[str, dict[str, tuple[str, bool]]] = {
    "insert_grade": {"student_id": ("int", True), "course_id": ("int", True),
                     "grade": ("number", True)},
    "set_grade_published": {"grade_id": ("int", True), "publish": ("bool", True)},
    "record_attendance": {"student_id": ("int", True), "course_id": ("int", True),
                          "status": ("bool", True)},
    "request_role": {"requested_role": ("str", True), "reason": ("str", True)},
    "approve_role_request": {"request_id": ("int", True)},
    "deny_role_request": {"request_id": ("int", True)},
    "edit_student_profile": {"student_id": ("int", True), "full_name": ("str", True),
                             "email": ("str", True), "department": ("str", True)},
    "edit_my_profile": {"full_name": ("str", True), "email": ("str", True),
                        "dob": ("str", False), "department": ("str", False)},
    "reclassify_student": {"student_id": ("int", True), "clearance_level": ("int", True)},
    "view_student_profile": {"student_id": ("int", False)},
    "view_attendance": {"student_id": ("str", False), "course_id": ("str", False)},
    "view_grades": {},
    "view_public_courses": {},
    "get_user_context": {},
    "list_users": {},
    "list_pending_requests": {},
    "view_my_profile": {},
}

# Operations that change tables.
WRITE_OPERATIONS = [
    "reclassify_student", "insert_grade", "set_grade_published", "record_attendance",
    "request_role", "approve_role_request", "deny_role_request",
    "edit_student_profile", "edit_my_profile",
]
