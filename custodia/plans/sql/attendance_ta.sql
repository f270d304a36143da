-- Attendance as the first TA sees it: its assigned courses, students at or below its level.
WITH who AS (
  SELECT * FROM user_accounts
  WHERE user_id = (SELECT min(user_id) FROM user_accounts WHERE role = 'TA')
)
SELECT a.attendance_id, a.student_id, a.course_id, a.status, a.date_recorded,
       a.recorded_by_user_id
FROM attendance a
WHERE a.course_id IN (SELECT t.course_id FROM ta_course t, who WHERE t.ta_user_id = who.user_id)
  AND a.student_id IN (
    SELECT s.student_id FROM student s, who
    WHERE s.clearance_level IS NOT NULL AND s.clearance_level <= who.clearance_level)
ORDER BY a.attendance_id DESC
