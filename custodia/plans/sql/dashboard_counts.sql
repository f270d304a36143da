-- Admin dashboard totals.
SELECT (SELECT count(*) FROM user_accounts) AS users,
       (SELECT count(*) FROM role_requests WHERE status = 'Pending') AS pending_requests,
       (SELECT count(*) FROM grades) AS grades
