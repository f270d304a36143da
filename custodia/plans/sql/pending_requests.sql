-- Open role requests, newest first.
SELECT request_id, user_id, current_role, requested_role, reason, status, request_date
FROM role_requests
WHERE status = 'Pending'
ORDER BY request_date DESC, request_id DESC
