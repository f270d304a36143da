-- Share of present records per course, courses with at least three rows.
SELECT course_id,
       count(*) AS records_count,
       count(*) FILTER (WHERE status) AS present_count,
       (count(*) FILTER (WHERE status))::DOUBLE / count(*) AS present_rate
FROM attendance
GROUP BY course_id
HAVING count(*) >= 3
