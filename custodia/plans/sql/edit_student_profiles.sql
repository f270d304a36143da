-- Checked student profile edits; the highest accepted seq per student is final.
WITH c AS (
  SELECT * FROM portal_requests WHERE operation = 'edit_student_profile'
  QUALIFY row_number() OVER (PARTITION BY seq) = 1
), p AS (
  SELECT c.seq, u.role AS actor_role, u.student_id AS actor_student_id,
         coalesce(u.role IS NOT NULL AND EXISTS (
           SELECT 1 FROM proc_grants g
           WHERE g.role = u.role AND g.operation = 'edit_student_profile'), false) AS allowed,
         CASE WHEN json_valid(c.body) AND json_type(c.body) = 'OBJECT' THEN c.body END AS j
  FROM c LEFT JOIN user_accounts u ON u.user_id = c.actor_user_id
), f AS (
  SELECT *,
         CASE WHEN json_type(j, '$.student_id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract_string(j, '$.student_id') AS BIGINT) END AS student_id,
         CASE WHEN json_type(j, '$.full_name') = 'VARCHAR' THEN substring(regexp_replace(json_extract_string(j, '$.full_name'), '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), 1, 100) END AS full_name,
         CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN substring(regexp_replace(json_extract_string(j, '$.email'), '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), 1, 100) END AS email,
         CASE WHEN json_type(j, '$.department') = 'VARCHAR' THEN substring(regexp_replace(json_extract_string(j, '$.department'), '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), 1, 100) END AS department
  FROM p
), r AS (
  SELECT f.*,
         CASE WHEN NOT allowed THEN 'ROLE_DENIED'
              WHEN j IS NULL OR student_id IS NULL OR coalesce(full_name, '') = ''
                   OR coalesce(email, '') = '' OR coalesce(department, '') = '' THEN 'BAD_INPUT'
              WHEN actor_role = 'Student'
                   AND (actor_student_id IS NULL OR actor_student_id <> student_id)
                THEN 'NOT_OWN_PROFILE'
              WHEN NOT EXISTS (SELECT 1 FROM student s WHERE s.student_id = f.student_id)
                THEN 'STUDENT_NOT_FOUND'
         END AS reject_reason
  FROM f
)
SELECT seq, student_id, full_name, email, department, reject_reason,
       coalesce(reject_reason IS NULL
                AND seq = max(CASE WHEN reject_reason IS NULL THEN seq END)
                          OVER (PARTITION BY student_id), false) AS final
FROM r
