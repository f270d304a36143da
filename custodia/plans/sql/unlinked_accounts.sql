-- Student and Instructor accounts with a missing or dangling identity link.
SELECT user_id, role,
       CASE WHEN student_id IS NULL THEN 'NOT_LINKED' ELSE 'LINK_MISSING' END AS problem
FROM user_accounts u
WHERE role = 'Student'
  AND (student_id IS NULL OR NOT EXISTS (SELECT 1 FROM student s WHERE s.student_id = u.student_id))
UNION ALL
SELECT user_id, role,
       CASE WHEN instructor_id IS NULL THEN 'NOT_LINKED' ELSE 'LINK_MISSING' END
FROM user_accounts u
WHERE role = 'Instructor'
  AND (instructor_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM instructor i WHERE i.instructor_id = u.instructor_id))
