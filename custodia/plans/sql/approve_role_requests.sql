-- Approval calls, competing with denials in seq order.
WITH c AS (
  SELECT * FROM portal_requests
  WHERE operation IN ('approve_role_request', 'deny_role_request')
  QUALIFY row_number() OVER (PARTITION BY seq) = 1
), p AS (
  SELECT c.seq, c.operation,
         coalesce(u.role IS NOT NULL AND EXISTS (
           SELECT 1 FROM proc_grants g WHERE g.role = u.role AND g.operation = c.operation),
           false) AS allowed,
         CASE WHEN json_valid(c.body) AND json_type(c.body) = 'OBJECT'
                   AND json_type(c.body, '$.request_id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract_string(c.body, '$.request_id') AS BIGINT) END AS request_id
  FROM c LEFT JOIN user_accounts u ON u.user_id = c.actor_user_id
), q AS (
  SELECT p.*, r.user_id AS req_user_id, r.requested_role,
         coalesce(r.status = 'Pending', false) AS pending,
         coalesce(r.requested_role IN ('Admin', 'Instructor', 'TA', 'Student', 'Guest'), false)
           AS valid_role
  FROM p LEFT JOIN role_requests r ON r.request_id = p.request_id
), d AS (
  SELECT q.*,
         min(CASE WHEN allowed AND request_id IS NOT NULL AND pending
                       AND (operation = 'deny_role_request' OR valid_role) THEN seq END)
           OVER (PARTITION BY request_id) AS winner_seq
  FROM q
), o AS (
  SELECT d.*,
         CASE WHEN NOT allowed THEN 'ROLE_DENIED'
              WHEN request_id IS NULL THEN 'BAD_INPUT'
              WHEN NOT pending OR winner_seq < seq THEN 'REQUEST_NOT_PENDING'
              WHEN operation = 'approve_role_request' AND NOT valid_role THEN 'INVALID_ROLE'
         END AS reject_reason
  FROM d
)
, a AS (
  SELECT seq, request_id,
         CASE WHEN reject_reason IS NULL THEN req_user_id END AS user_id,
         CASE WHEN reject_reason IS NULL THEN requested_role END AS new_role,
         reject_reason
  FROM o WHERE operation = 'approve_role_request'
)
SELECT seq, request_id, user_id, new_role, reject_reason,
       coalesce(reject_reason IS NULL
                AND seq = max(CASE WHEN reject_reason IS NULL THEN seq END)
                          OVER (PARTITION BY user_id), false) AS final
FROM a
