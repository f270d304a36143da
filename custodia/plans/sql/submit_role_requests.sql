-- Checked role upgrade requests and the request ids the accepted ones receive.
WITH c AS (
  SELECT * FROM portal_requests WHERE operation = 'request_role'
  QUALIFY row_number() OVER (PARTITION BY seq) = 1
), p AS (
  SELECT c.seq, c.actor_user_id AS user_id, u.role AS current_role,
         coalesce(u.role IS NOT NULL AND EXISTS (
           SELECT 1 FROM proc_grants g WHERE g.role = u.role AND g.operation = 'request_role')
           AND u.role IN ('Student', 'TA'), false) AS allowed,
         CASE WHEN json_valid(c.body) AND json_type(c.body) = 'OBJECT' THEN c.body END AS j
  FROM c LEFT JOIN user_accounts u ON u.user_id = c.actor_user_id
), f AS (
  SELECT *,
         CASE WHEN json_type(j, '$.requested_role') = 'VARCHAR'
              THEN regexp_replace(json_extract_string(j, '$.requested_role'),
                   '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')
         END AS requested_role,
         CASE WHEN json_type(j, '$.reason') = 'VARCHAR'
              THEN regexp_replace(json_extract_string(j, '$.reason'),
                   '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')
         END AS reason_t
  FROM p
), r AS (
  SELECT f.*,
         CASE WHEN NOT allowed THEN 'ROLE_DENIED'
              WHEN j IS NULL OR requested_role IS NULL OR reason_t IS NULL THEN 'BAD_INPUT'
              WHEN NOT ((current_role = 'Student' AND requested_role IN ('TA', 'Instructor', 'Admin'))
                        OR (current_role = 'TA' AND requested_role IN ('Instructor', 'Admin')))
                THEN 'INVALID_ROLE'
              WHEN length(reason_t) < 5 THEN 'REASON_TOO_SHORT'
         END AS reject_reason
  FROM f
)
SELECT seq, user_id, current_role, requested_role, substring(reason_t, 1, 255) AS reason,
       reject_reason,
       CASE WHEN reject_reason IS NULL
            THEN (SELECT coalesce(max(request_id), 0) FROM role_requests)
                 + row_number() OVER (PARTITION BY reject_reason IS NULL ORDER BY seq)
       END AS request_id
FROM r
