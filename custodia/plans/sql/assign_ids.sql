-- Dense new ids for the attendance calls, after the largest attendance id.
SELECT seq,
       (SELECT coalesce(max(attendance_id), 0) FROM attendance)
         + row_number() OVER (ORDER BY seq) AS new_id
FROM (SELECT DISTINCT seq FROM portal_requests WHERE operation = 'record_attendance') c
