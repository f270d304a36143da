-- Own attendance of the first linked Student account.
WITH who AS (
  SELECT * FROM user_accounts
  WHERE user_id = (SELECT min(user_id) FROM user_accounts
                   WHERE role = 'Student' AND student_id IS NOT NULL)
)
SELECT a.attendance_id, a.student_id, a.course_id, a.status, a.date_recorded,
       a.recorded_by_user_id
FROM attendance a, who
WHERE a.student_id = who.student_id
  AND EXISTS (SELECT 1 FROM student s
              WHERE s.student_id = a.student_id AND s.clearance_level IS NOT NULL
                AND s.clearance_level <= who.clearance_level)
ORDER BY a.attendance_id DESC
