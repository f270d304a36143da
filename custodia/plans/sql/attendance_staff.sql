-- Attendance as the first Instructor sees it: students at or below the reader's level.
WITH who AS (
  SELECT * FROM user_accounts
  WHERE user_id = (SELECT min(user_id) FROM user_accounts WHERE role = 'Instructor')
)
SELECT a.attendance_id, a.student_id, a.course_id, a.status, a.date_recorded,
       a.recorded_by_user_id
FROM attendance a
WHERE a.student_id IN (
  SELECT s.student_id FROM student s, who
  WHERE s.clearance_level IS NOT NULL AND s.clearance_level <= who.clearance_level)
ORDER BY a.attendance_id DESC
