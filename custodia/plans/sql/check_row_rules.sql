-- Rows breaking a required-field, length or domain rule.
SELECT 'student' AS table_name, student_id AS key_value, 'full_name:not_null' AS rule FROM student WHERE full_name IS NULL
UNION ALL
SELECT 'student' AS table_name, student_id AS key_value, 'email:not_null' AS rule FROM student WHERE email IS NULL
UNION ALL
SELECT 'student' AS table_name, student_id AS key_value, 'clearance_level:not_null' AS rule FROM student WHERE clearance_level IS NULL
UNION ALL
SELECT 'student', student_id, 'full_name:too_long' FROM student WHERE length(full_name) > 100
UNION ALL
SELECT 'student', student_id, 'email:too_long' FROM student WHERE length(email) > 100
UNION ALL
SELECT 'student', student_id, 'department:too_long' FROM student WHERE length(department) > 100
UNION ALL
SELECT 'instructor' AS table_name, instructor_id AS key_value, 'full_name:not_null' AS rule FROM instructor WHERE full_name IS NULL
UNION ALL
SELECT 'instructor' AS table_name, instructor_id AS key_value, 'email:not_null' AS rule FROM instructor WHERE email IS NULL
UNION ALL
SELECT 'instructor' AS table_name, instructor_id AS key_value, 'clearance_level:not_null' AS rule FROM instructor WHERE clearance_level IS NULL
UNION ALL
SELECT 'instructor', instructor_id, 'full_name:too_long' FROM instructor WHERE length(full_name) > 100
UNION ALL
SELECT 'instructor', instructor_id, 'email:too_long' FROM instructor WHERE length(email) > 100
UNION ALL
SELECT 'course' AS table_name, course_id AS key_value, 'course_name:not_null' AS rule FROM course WHERE course_name IS NULL
UNION ALL
SELECT 'course', course_id, 'course_name:too_long' FROM course WHERE length(course_name) > 100
UNION ALL
SELECT 'enrollment' AS table_name, enrollment_id AS key_value, 'student_id:not_null' AS rule FROM enrollment WHERE student_id IS NULL
UNION ALL
SELECT 'enrollment' AS table_name, enrollment_id AS key_value, 'course_id:not_null' AS rule FROM enrollment WHERE course_id IS NULL
UNION ALL
SELECT 'enrollment' AS table_name, enrollment_id AS key_value, 'enroll_date:not_null' AS rule FROM enrollment WHERE enroll_date IS NULL
UNION ALL
SELECT 'user_accounts' AS table_name, user_id AS key_value, 'username_enc:not_null' AS rule FROM user_accounts WHERE username_enc IS NULL
UNION ALL
SELECT 'user_accounts' AS table_name, user_id AS key_value, 'password_enc:not_null' AS rule FROM user_accounts WHERE password_enc IS NULL
UNION ALL
SELECT 'user_accounts' AS table_name, user_id AS key_value, 'role:not_null' AS rule FROM user_accounts WHERE role IS NULL
UNION ALL
SELECT 'user_accounts' AS table_name, user_id AS key_value, 'clearance_level:not_null' AS rule FROM user_accounts WHERE clearance_level IS NULL
UNION ALL
SELECT 'user_accounts', user_id, 'full_name:too_long' FROM user_accounts WHERE length(full_name) > 100
UNION ALL
SELECT 'user_accounts', user_id, 'email:too_long' FROM user_accounts WHERE length(email) > 100
UNION ALL
SELECT 'user_accounts', user_id, 'role:too_long' FROM user_accounts WHERE length(role) > 50
UNION ALL
SELECT 'user_accounts', user_id, 'role:domain' FROM user_accounts WHERE role NOT IN ('Admin', 'Instructor', 'TA', 'Student', 'Guest')
UNION ALL
SELECT 'ta_course' AS table_name, assignment_id AS key_value, 'ta_user_id:not_null' AS rule FROM ta_course WHERE ta_user_id IS NULL
UNION ALL
SELECT 'ta_course' AS table_name, assignment_id AS key_value, 'course_id:not_null' AS rule FROM ta_course WHERE course_id IS NULL
UNION ALL
SELECT 'ta_course' AS table_name, assignment_id AS key_value, 'assign_date:not_null' AS rule FROM ta_course WHERE assign_date IS NULL
UNION ALL
SELECT 'grades' AS table_name, grade_id AS key_value, 'student_id_enc:not_null' AS rule FROM grades WHERE student_id_enc IS NULL
UNION ALL
SELECT 'grades' AS table_name, grade_id AS key_value, 'student_id:not_null' AS rule FROM grades WHERE student_id IS NULL
UNION ALL
SELECT 'grades' AS table_name, grade_id AS key_value, 'course_id:not_null' AS rule FROM grades WHERE course_id IS NULL
UNION ALL
SELECT 'grades' AS table_name, grade_id AS key_value, 'is_published:not_null' AS rule FROM grades WHERE is_published IS NULL
UNION ALL
SELECT 'grades' AS table_name, grade_id AS key_value, 'date_entered:not_null' AS rule FROM grades WHERE date_entered IS NULL
UNION ALL
SELECT 'attendance' AS table_name, attendance_id AS key_value, 'student_id:not_null' AS rule FROM attendance WHERE student_id IS NULL
UNION ALL
SELECT 'attendance' AS table_name, attendance_id AS key_value, 'course_id:not_null' AS rule FROM attendance WHERE course_id IS NULL
UNION ALL
SELECT 'attendance' AS table_name, attendance_id AS key_value, 'status:not_null' AS rule FROM attendance WHERE status IS NULL
UNION ALL
SELECT 'attendance' AS table_name, attendance_id AS key_value, 'date_recorded:not_null' AS rule FROM attendance WHERE date_recorded IS NULL
UNION ALL
SELECT 'role_requests' AS table_name, request_id AS key_value, 'request_id:not_null' AS rule FROM role_requests WHERE request_id IS NULL
UNION ALL
SELECT 'role_requests' AS table_name, request_id AS key_value, 'user_id:not_null' AS rule FROM role_requests WHERE user_id IS NULL
UNION ALL
SELECT 'role_requests' AS table_name, request_id AS key_value, 'current_role:not_null' AS rule FROM role_requests WHERE current_role IS NULL
UNION ALL
SELECT 'role_requests' AS table_name, request_id AS key_value, 'requested_role:not_null' AS rule FROM role_requests WHERE requested_role IS NULL
UNION ALL
SELECT 'role_requests' AS table_name, request_id AS key_value, 'reason:not_null' AS rule FROM role_requests WHERE reason IS NULL
UNION ALL
SELECT 'role_requests' AS table_name, request_id AS key_value, 'status:not_null' AS rule FROM role_requests WHERE status IS NULL
UNION ALL
SELECT 'role_requests' AS table_name, request_id AS key_value, 'request_date:not_null' AS rule FROM role_requests WHERE request_date IS NULL
UNION ALL
SELECT 'role_requests', request_id, 'current_role:too_long' FROM role_requests WHERE length(current_role) > 50
UNION ALL
SELECT 'role_requests', request_id, 'requested_role:too_long' FROM role_requests WHERE length(requested_role) > 50
UNION ALL
SELECT 'role_requests', request_id, 'reason:too_long' FROM role_requests WHERE length(reason) > 255
UNION ALL
SELECT 'role_requests', request_id, 'status:too_long' FROM role_requests WHERE length(status) > 20
UNION ALL
SELECT 'role_requests', request_id, 'status:domain' FROM role_requests WHERE status NOT IN ('Pending', 'Approved', 'Denied')
