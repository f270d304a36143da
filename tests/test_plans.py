"""Physical plans stay JVM-side, never build cartesian products, and prune and push filters."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from custodia.plans import jobs, reports

NO_PYTHON_OR_CARTESIAN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                          "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]

JOBS = ["safe_avg_grades", "safe_avg_by_department", "grades_staff", "attendance_ta",
        "attendance_staff", "student_profiles", "attendance_visibility", "profile_visibility",
        "check_foreign_keys", "check_unique_keys", "check_row_rules", "resolve_logins",
        "verify_credentials", "authorize_requests", "dashboard_counts", "search_rows",
        "published_transcripts", "approx_grade_quantiles"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_jvm_side_without_cartesian_products(spark, root, name):
    text = plan_text((getattr(reports, name, None) or getattr(jobs, name))(spark, root))
    for bad in NO_PYTHON_OR_CARTESIAN:
        assert bad not in text, f"{name} plan contains {bad}"


def test_reader_filters_reach_the_scan(spark, root):
    text = plan_text(reports.attendance_ta(spark, root))
    assert "EqualTo(ta_user_id," in text
    assert "LessThanOrEqual(clearance_level," in text


def test_aggregate_reads_only_needed_columns(spark, root):
    text = plan_text(jobs.safe_avg_grades(spark, root))
    schemas = [line.strip() for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all("student_id_enc" not in s and "date_entered" not in s for s in schemas)


def test_key_is_not_printed_in_plans(spark, root):
    text = plan_text(reports.grades_staff(spark, root))
    assert jobs.table_key(spark).hex() not in text.lower()
