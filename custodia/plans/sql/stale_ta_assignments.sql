-- TA assignments held by missing accounts or accounts that are not TAs.
SELECT t.assignment_id, t.ta_user_id, t.course_id, u.role,
       CASE WHEN u.user_id IS NULL THEN 'UNKNOWN_USER' ELSE 'NOT_A_TA' END AS problem
FROM ta_course t LEFT JOIN user_accounts u ON u.user_id = t.ta_user_id
WHERE u.user_id IS NULL OR u.role IS NULL OR u.role <> 'TA'
