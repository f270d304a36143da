-- Account names and emails with per-role defaults where missing.
SELECT user_id, role,
       coalesce(full_name, CASE role WHEN 'Admin' THEN 'Administrator'
                                     WHEN 'TA' THEN 'Teaching Assistant'
                                     WHEN 'Instructor' THEN 'Instructor' END) AS full_name,
       coalesce(email, CASE role WHEN 'Admin' THEN 'admin@example.edu'
                                 WHEN 'TA' THEN 'ta@example.edu'
                                 WHEN 'Instructor' THEN 'instructor@example.edu' END) AS email
FROM user_accounts
