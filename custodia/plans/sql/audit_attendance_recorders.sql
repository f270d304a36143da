-- Attendance rows whose recorder could not record them today.
WITH a AS (
  SELECT a.attendance_id, a.recorded_by_user_id, a.course_id, u.user_id, u.role
  FROM attendance a LEFT JOIN user_accounts u ON u.user_id = a.recorded_by_user_id
  WHERE a.recorded_by_user_id IS NOT NULL
), r AS (
  SELECT attendance_id, recorded_by_user_id,
         CASE WHEN user_id IS NULL THEN 'UNKNOWN_USER'
              WHEN role IS NULL OR NOT EXISTS (
                SELECT 1 FROM proc_grants g
                WHERE g.role = a.role AND g.operation = 'record_attendance') THEN 'ROLE_DENIED'
              WHEN role = 'TA' AND NOT EXISTS (
                SELECT 1 FROM ta_course t
                WHERE t.ta_user_id = a.recorded_by_user_id AND t.course_id = a.course_id)
                THEN 'TA_NOT_ASSIGNED'
         END AS issue
  FROM a
)
SELECT * FROM r WHERE issue IS NOT NULL
