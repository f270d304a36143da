-- The profile each account's own page shows.
SELECT u.user_id, u.role,
       CASE WHEN u.role = 'Guest' THEN 1 ELSE u.clearance_level END AS clearance_level,
       u.student_id, u.instructor_id,
       CASE WHEN u.role = 'Student' AND s.clearance_level <= u.clearance_level THEN s.full_name
            WHEN u.role IN ('Admin', 'TA') THEN u.full_name END AS full_name,
       CASE WHEN u.role = 'Student' AND s.clearance_level <= u.clearance_level THEN s.email
            WHEN u.role IN ('Admin', 'TA') THEN u.email END AS email,
       CASE WHEN u.role = 'Student' AND s.clearance_level <= u.clearance_level THEN s.dob END AS dob,
       CASE WHEN u.role = 'Student' AND s.clearance_level <= u.clearance_level
            THEN s.department END AS department
FROM user_accounts u
LEFT JOIN student s ON s.student_id = u.student_id
WHERE u.role IN ('Admin', 'Instructor', 'TA', 'Student', 'Guest')
