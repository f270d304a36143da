-- Answers to logged 'view my profile' calls.
WITH c AS (
  SELECT DISTINCT seq, actor_user_id FROM portal_requests WHERE operation = 'view_my_profile'
), a AS (
  SELECT c.seq, u.user_id, u.role, u.clearance_level, u.full_name, u.email,
         coalesce(u.role IS NOT NULL AND EXISTS (
           SELECT 1 FROM proc_grants g WHERE g.role = u.role AND g.operation = 'view_my_profile'),
           false) AS ok
  FROM c LEFT JOIN user_accounts u ON u.user_id = c.actor_user_id
)
SELECT seq,
       CASE WHEN ok THEN NULL ELSE 'ROLE_DENIED' END AS reject_reason,
       CASE WHEN ok THEN user_id END AS user_id,
       CASE WHEN ok THEN role END AS role,
       CASE WHEN ok THEN clearance_level END AS clearance_level,
       CASE WHEN ok THEN full_name END AS full_name,
       CASE WHEN ok THEN email END AS email
FROM a
