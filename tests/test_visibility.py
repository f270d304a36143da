"""Which student profiles the TAs may open."""

from __future__ import annotations

from custodia.operators.reads import profile_visibility


def test_a_profile_comes_up_once_without_a_search_for_repeats(spark):
    users = spark.createDataFrame([(1, "TA", 2), (2, "TA", 1), (3, "Admin", 4), (4, "TA", None), (1, "TA", 1)],
                                  "user_id long, role string, clearance_level int")
    taught = spark.createDataFrame([(1, 10), (1, 11), (1, 11), (2, 10), (2, None), (3, 10), (4, 10), (None, 10)],
                                   "ta_user_id long, course_id long")
    enrolled = spark.createDataFrame([(7, 10), (7, 11), (7, 11), (8, 11), (9, 10), (None, 10), (6, 10), (5, None)],
                                     "student_id long, course_id long")
    student = spark.createDataFrame([(7, 1), (8, 2), (9, 3), (6, None), (5, 1), (None, 1)],
                                    "student_id long, clearance_level int")
    pairs = profile_visibility(users, taught, enrolled, student)
    assert sorted(map(tuple, pairs.collect())) == [(1, 7), (1, 8), (2, 7)]
    # Pairs can outnumber all rows read, so they are neither held nor moved after the join.
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.split("Join", 1)[0]
