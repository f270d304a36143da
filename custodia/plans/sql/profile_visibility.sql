-- For every TA account: the student profiles it may open.
SELECT DISTINCT t.user_id AS ta_user_id, e.student_id
FROM user_accounts t
JOIN ta_course tc ON tc.ta_user_id = t.user_id
JOIN enrollment e ON e.course_id = tc.course_id
JOIN student s ON s.student_id = e.student_id
WHERE t.role = 'TA' AND s.clearance_level IS NOT NULL AND s.clearance_level <= t.clearance_level
