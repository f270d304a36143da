-- Key values held by more than one row.
SELECT 'student' AS table_name, 'student_id' AS key_name, CAST(student_id AS VARCHAR) AS key_value,
       count(*) AS occurrences
FROM student WHERE student_id IS NOT NULL GROUP BY student_id HAVING count(*) > 1
UNION ALL
SELECT 'instructor', 'instructor_id', CAST(instructor_id AS VARCHAR), count(*)
FROM instructor WHERE instructor_id IS NOT NULL GROUP BY instructor_id HAVING count(*) > 1
UNION ALL
SELECT 'course', 'course_id', CAST(course_id AS VARCHAR), count(*)
FROM course WHERE course_id IS NOT NULL GROUP BY course_id HAVING count(*) > 1
UNION ALL
SELECT 'enrollment', 'enrollment_id', CAST(enrollment_id AS VARCHAR), count(*)
FROM enrollment WHERE enrollment_id IS NOT NULL GROUP BY enrollment_id HAVING count(*) > 1
UNION ALL
SELECT 'enrollment', 'student_id,course_id', CAST(student_id AS VARCHAR) || ',' || CAST(course_id AS VARCHAR), count(*)
FROM enrollment WHERE student_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY student_id, course_id HAVING count(*) > 1
UNION ALL
SELECT 'user_accounts', 'user_id', CAST(user_id AS VARCHAR), count(*)
FROM user_accounts WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'ta_course', 'assignment_id', CAST(assignment_id AS VARCHAR), count(*)
FROM ta_course WHERE assignment_id IS NOT NULL GROUP BY assignment_id HAVING count(*) > 1
UNION ALL
SELECT 'ta_course', 'ta_user_id,course_id', CAST(ta_user_id AS VARCHAR) || ',' || CAST(course_id AS VARCHAR), count(*)
FROM ta_course WHERE ta_user_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY ta_user_id, course_id HAVING count(*) > 1
UNION ALL
SELECT 'grades', 'grade_id', CAST(grade_id AS VARCHAR), count(*)
FROM grades WHERE grade_id IS NOT NULL GROUP BY grade_id HAVING count(*) > 1
UNION ALL
SELECT 'attendance', 'attendance_id', CAST(attendance_id AS VARCHAR), count(*)
FROM attendance WHERE attendance_id IS NOT NULL GROUP BY attendance_id HAVING count(*) > 1
UNION ALL
SELECT 'role_requests', 'request_id', CAST(request_id AS VARCHAR), count(*)
FROM role_requests WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1
