-- Public course catalogue.
SELECT course_id, course_name, public_info FROM course ORDER BY course_id
