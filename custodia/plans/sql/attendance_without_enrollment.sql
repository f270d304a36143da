-- Attendance rows whose student is not enrolled in the course.
SELECT a.attendance_id, a.student_id, a.course_id
FROM attendance a
WHERE NOT EXISTS (SELECT 1 FROM enrollment e
                  WHERE e.student_id = a.student_id AND e.course_id = a.course_id)
