-- Purge of never-enrolled students and of student ids that only child rows still name.
WITH targets AS (
  SELECT student_id FROM student WHERE student_id NOT IN (
    SELECT student_id FROM enrollment WHERE student_id IS NOT NULL)
  UNION
  SELECT student_id FROM (
    SELECT student_id FROM enrollment UNION ALL SELECT student_id FROM grades
    UNION ALL SELECT student_id FROM attendance) c
  WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM student)
), o AS (
  SELECT t.student_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM student s WHERE s.student_id = t.student_id)
                THEN 'NOT_FOUND'
              WHEN EXISTS (SELECT 1 FROM user_accounts u WHERE u.student_id = t.student_id)
                THEN 'BLOCKED'
              ELSE 'DELETED' END AS outcome
  FROM targets t WHERE t.student_id IS NOT NULL
)
SELECT o.student_id, o.outcome,
       CASE WHEN outcome = 'DELETED' THEN (SELECT count(*) FROM enrollment e
                                           WHERE e.student_id = o.student_id) ELSE 0 END
         AS removed_enrollments,
       CASE WHEN outcome = 'DELETED' THEN (SELECT count(*) FROM grades g
                                           WHERE g.student_id = o.student_id) ELSE 0 END
         AS removed_grades,
       CASE WHEN outcome = 'DELETED' THEN (SELECT count(*) FROM attendance a
                                           WHERE a.student_id = o.student_id) ELSE 0 END
         AS removed_attendance
FROM o
