-- Attendance with display labels.
SELECT attendance_id,
       CASE WHEN status THEN 'Present' ELSE 'Absent' END AS status_label,
       strftime(date_recorded, '%Y-%m-%d') AS day,
       coalesce(CAST(recorded_by_user_id AS VARCHAR), '-') AS recorder,
       CASE WHEN status THEN 'Yes' ELSE 'No' END AS yes_no
FROM attendance
