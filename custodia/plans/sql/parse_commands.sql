-- Grade entry bodies decoded into typed fields.
WITH c AS (
  SELECT * FROM portal_requests WHERE operation = 'insert_grade'
  QUALIFY row_number() OVER (PARTITION BY seq) = 1
), p AS (
  SELECT seq, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM c
), f AS (
  SELECT seq, j,
         CASE WHEN json_type(j, '$.student_id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract_string(j, '$.student_id') AS BIGINT) END AS student_id,
         CASE WHEN json_type(j, '$.course_id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract_string(j, '$.course_id') AS BIGINT) END AS course_id,
         CASE WHEN json_type(j, '$.grade') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.grade') AS DECIMAL(38, 18)), 2)
                            AS DECIMAL(5, 2)) END AS grade
  FROM p
)
SELECT seq, student_id, course_id, grade,
       (j IS NULL OR student_id IS NULL OR course_id IS NULL OR grade IS NULL) AS bad_input
FROM f
