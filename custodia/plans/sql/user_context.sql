-- Identity context of every account that acts in the request log.
SELECT user_id, role, clearance_level, student_id, instructor_id
FROM user_accounts
WHERE user_id IN (SELECT actor_user_id FROM portal_requests WHERE actor_user_id IS NOT NULL)
