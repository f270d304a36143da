-- Checked 'my profile' edits, their targets, and the final edit per target.
WITH c AS (
  SELECT * FROM portal_requests WHERE operation = 'edit_my_profile'
  QUALIFY row_number() OVER (PARTITION BY seq) = 1
), p AS (
  SELECT c.seq, c.actor_user_id, u.role AS actor_role, u.student_id AS actor_student_id,
         u.instructor_id AS actor_instructor_id,
         coalesce(u.role IS NOT NULL AND EXISTS (
           SELECT 1 FROM proc_grants g
           WHERE g.role = u.role AND g.operation = 'edit_my_profile'), false) AS allowed,
         CASE WHEN json_valid(c.body) AND json_type(c.body) = 'OBJECT' THEN c.body END AS j
  FROM c LEFT JOIN user_accounts u ON u.user_id = c.actor_user_id
), f AS (
  SELECT *,
         CASE WHEN json_type(j, '$.full_name') = 'VARCHAR' THEN substring(regexp_replace(json_extract_string(j, '$.full_name'), '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), 1, 100) END AS full_name,
         CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN substring(regexp_replace(json_extract_string(j, '$.email'), '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), 1, 100) END AS email,
         CASE WHEN json_type(j, '$.dob') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(j, '$.dob'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(json_extract_string(j, '$.dob') AS DATE) END AS dob_v,
         CASE WHEN json_type(j, '$.department') = 'VARCHAR' THEN substring(regexp_replace(json_extract_string(j, '$.department'), '^[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\x{0b}\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g'), 1, 100) END AS dept_v,
         json_type(j, '$.dob') AS dob_t,
         json_type(j, '$.department') AS dept_t
  FROM p
), r AS (
  SELECT f.*,
         CASE WHEN NOT allowed THEN 'ROLE_DENIED'
              WHEN j IS NULL OR coalesce(full_name, '') = '' OR coalesce(email, '') = ''
                   OR (dob_t IS NOT NULL AND dob_t <> 'NULL' AND dob_v IS NULL)
                   OR (dept_t IS NOT NULL AND dept_t <> 'NULL' AND dept_t <> 'VARCHAR')
                THEN 'BAD_INPUT'
              WHEN actor_role = 'Student' AND actor_student_id IS NULL THEN 'NOT_LINKED'
              WHEN actor_role = 'Instructor' AND actor_instructor_id IS NULL THEN 'NOT_LINKED'
         END AS reject_reason,
         CASE WHEN allowed THEN
           CASE WHEN actor_role = 'Student' THEN 'student'
                WHEN actor_role = 'Instructor' THEN 'instructor'
                WHEN actor_role IN ('Admin', 'TA') THEN 'user_accounts' END END AS target_table,
         CASE WHEN allowed THEN
           CASE WHEN actor_role = 'Student' THEN actor_student_id
                WHEN actor_role = 'Instructor' THEN actor_instructor_id
                WHEN actor_role IN ('Admin', 'TA') THEN actor_user_id END END AS target_id
  FROM f
)
SELECT seq, target_table, target_id, full_name, email,
       CASE WHEN actor_role = 'Student' THEN dob_v END AS dob,
       CASE WHEN actor_role = 'Student' THEN nullif(dept_v, '') END AS department,
       reject_reason,
       coalesce(reject_reason IS NULL
                AND seq = max(CASE WHEN reject_reason IS NULL THEN seq END)
                          OVER (PARTITION BY target_table, target_id), false) AS final
FROM r
