-- Child rows whose non-NULL reference names no parent row.
SELECT 'course' AS child_table, 'instructor_id' AS child_column, c.course_id AS child_key,
       c.instructor_id AS missing_value
FROM course c WHERE c.instructor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM instructor p WHERE p.instructor_id = c.instructor_id)
UNION ALL
SELECT 'user_accounts', 'instructor_id', c.user_id, c.instructor_id
FROM user_accounts c WHERE c.instructor_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM instructor p WHERE p.instructor_id = c.instructor_id)
UNION ALL
SELECT 'enrollment', 'student_id', c.enrollment_id, c.student_id
FROM enrollment c WHERE c.student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM student p WHERE p.student_id = c.student_id)
UNION ALL
SELECT 'grades', 'student_id', c.grade_id, c.student_id
FROM grades c WHERE c.student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM student p WHERE p.student_id = c.student_id)
UNION ALL
SELECT 'attendance', 'student_id', c.attendance_id, c.student_id
FROM attendance c WHERE c.student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM student p WHERE p.student_id = c.student_id)
UNION ALL
SELECT 'user_accounts', 'student_id', c.user_id, c.student_id
FROM user_accounts c WHERE c.student_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM student p WHERE p.student_id = c.student_id)
UNION ALL
SELECT 'enrollment', 'course_id', c.enrollment_id, c.course_id
FROM enrollment c WHERE c.course_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM course p WHERE p.course_id = c.course_id)
UNION ALL
SELECT 'ta_course', 'course_id', c.assignment_id, c.course_id
FROM ta_course c WHERE c.course_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM course p WHERE p.course_id = c.course_id)
UNION ALL
SELECT 'grades', 'course_id', c.grade_id, c.course_id
FROM grades c WHERE c.course_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM course p WHERE p.course_id = c.course_id)
UNION ALL
SELECT 'attendance', 'course_id', c.attendance_id, c.course_id
FROM attendance c WHERE c.course_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM course p WHERE p.course_id = c.course_id)
UNION ALL
SELECT 'ta_course', 'ta_user_id', c.assignment_id, c.ta_user_id
FROM ta_course c WHERE c.ta_user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_accounts p WHERE p.user_id = c.ta_user_id)
UNION ALL
SELECT 'attendance', 'recorded_by_user_id', c.attendance_id, c.recorded_by_user_id
FROM attendance c WHERE c.recorded_by_user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_accounts p WHERE p.user_id = c.recorded_by_user_id)
UNION ALL
SELECT 'role_requests', 'user_id', c.request_id, c.user_id
FROM role_requests c WHERE c.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_accounts p WHERE p.user_id = c.user_id)
