-- Every distinct logged call, allowed or denied by the grant table.
WITH c AS (SELECT DISTINCT seq, actor_user_id, operation FROM portal_requests),
a AS (
  SELECT c.seq, c.actor_user_id, c.operation, u.role,
         coalesce(u.role IS NOT NULL
                  AND EXISTS (SELECT 1 FROM proc_grants g
                              WHERE g.role = u.role AND g.operation = c.operation)
                  AND NOT (u.role = 'Admin' AND c.operation = 'request_role'), false) AS allowed
  FROM c LEFT JOIN user_accounts u ON u.user_id = c.actor_user_id
)
SELECT seq, actor_user_id, operation, role, allowed,
       CASE WHEN NOT allowed THEN 'ROLE_DENIED' END AS reject_reason
FROM a
