-- Courses with fewer than three grade rows.
SELECT course_id, count(*) AS records_count
FROM grades
GROUP BY course_id
HAVING count(*) < 3
