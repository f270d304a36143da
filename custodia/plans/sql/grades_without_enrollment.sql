-- Grade rows whose student is not enrolled in the graded course.
SELECT g.grade_id, g.student_id, g.course_id
FROM grades g
WHERE NOT EXISTS (SELECT 1 FROM enrollment e
                  WHERE e.student_id = g.student_id AND e.course_id = g.course_id)
