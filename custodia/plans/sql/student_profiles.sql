-- Answers to logged student profile lookups: a profile or the reason for refusal.
WITH c AS (
  SELECT * FROM portal_requests WHERE operation = 'view_student_profile'
  QUALIFY row_number() OVER (PARTITION BY seq) = 1
), p AS (
  SELECT c.seq, c.actor_user_id, u.role AS actor_role, u.student_id AS actor_student_id,
         u.clearance_level AS actor_clearance,
         coalesce(u.role IS NOT NULL AND EXISTS (
           SELECT 1 FROM proc_grants g
           WHERE g.role = u.role AND g.operation = 'view_student_profile'), false) AS allowed,
         CASE WHEN json_valid(c.body) AND json_type(c.body) = 'OBJECT' THEN c.body END AS j
  FROM c LEFT JOIN user_accounts u ON u.user_id = c.actor_user_id
), f AS (
  SELECT *,
         CASE WHEN json_type(j, '$.student_id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract_string(j, '$.student_id') AS BIGINT) END AS body_id,
         json_type(j, '$.student_id') AS id_t
  FROM p
), t AS (
  SELECT f.*, CASE WHEN actor_role = 'Student' THEN actor_student_id ELSE body_id END AS target
  FROM f
), r AS (
  SELECT t.*,
         CASE WHEN NOT allowed THEN 'ROLE_DENIED'
              WHEN j IS NULL OR (id_t IS NOT NULL AND id_t <> 'NULL' AND body_id IS NULL)
                THEN 'BAD_INPUT'
              WHEN actor_role = 'Student' AND actor_student_id IS NULL THEN 'NOT_LINKED'
              WHEN actor_role = 'TA' AND body_id IS NULL THEN 'STUDENT_ID_REQUIRED'
              WHEN actor_role = 'TA' AND NOT EXISTS (
                SELECT 1 FROM ta_course tc JOIN enrollment e ON e.course_id = tc.course_id
                WHERE tc.ta_user_id = t.actor_user_id AND e.student_id = t.target)
                THEN 'NOT_IN_TA_COURSES'
         END AS reject_reason
  FROM t
)
SELECT r.seq, r.reject_reason,
       CASE WHEN r.reject_reason IS NULL THEN r.target END AS student_id,
       CASE WHEN r.reject_reason IS NULL THEN s.full_name END AS full_name,
       CASE WHEN r.reject_reason IS NULL THEN s.email END AS email,
       CASE WHEN r.reject_reason IS NULL THEN s.dob END AS dob,
       CASE WHEN r.reject_reason IS NULL THEN s.department END AS department,
       CASE WHEN r.reject_reason IS NULL THEN s.clearance_level END AS clearance_level
FROM r LEFT JOIN student s ON s.student_id = r.target
WHERE r.reject_reason IS NOT NULL
   OR (s.clearance_level IS NOT NULL AND s.clearance_level <= r.actor_clearance)
