-- For every TA account: the attendance rows it may see.
SELECT t.user_id AS ta_user_id, a.attendance_id
FROM user_accounts t
JOIN (SELECT DISTINCT ta_user_id, course_id FROM ta_course) tc ON tc.ta_user_id = t.user_id
JOIN attendance a ON a.course_id = tc.course_id
JOIN student s ON s.student_id = a.student_id
WHERE t.role = 'TA' AND s.clearance_level IS NOT NULL AND s.clearance_level <= t.clearance_level
