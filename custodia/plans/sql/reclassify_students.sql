-- Latest valid clearance change per student.
WITH c AS (
  SELECT DISTINCT seq, body FROM portal_requests WHERE operation = 'reclassify_student'
), p AS (
  SELECT seq,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.student_id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(body, '$.student_id') AS BIGINT) END AS student_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.clearance_level') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(body, '$.clearance_level') AS INTEGER) END AS clearance_level
  FROM c
), v AS (
  SELECT * FROM p
  WHERE student_id IS NOT NULL AND clearance_level IS NOT NULL
    AND student_id IN (SELECT student_id FROM student)
)
SELECT student_id, arg_max(clearance_level, seq) AS clearance_level, max(seq) AS last_seq
FROM v GROUP BY student_id
