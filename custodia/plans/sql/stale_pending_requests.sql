-- Requests pending for 30 days or more at the end of the activity period.
SELECT request_id, user_id, requested_role,
       CAST(floor(epoch(TIMESTAMP '2026-07-01 00:00:00' - request_date) / 86400) AS INTEGER)
         AS age_days
FROM role_requests
WHERE status = 'Pending'
  AND request_date <= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
