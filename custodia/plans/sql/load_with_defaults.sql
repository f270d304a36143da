-- Enrollment rows with omitted dates set to the load time.
SELECT enrollment_id, student_id, course_id,
       coalesce(enroll_date, TIMESTAMP '2026-07-01 00:00:00') AS enroll_date
FROM enrollment
