-- Grade rows whose publication date disagrees with the published flag.
SELECT grade_id, is_published, date_entered, published_date,
       CASE WHEN is_published AND published_date IS NULL THEN 'PUBLISHED_WITHOUT_DATE'
            WHEN NOT is_published AND published_date IS NOT NULL THEN 'UNPUBLISHED_WITH_DATE'
            ELSE 'PUBLISHED_BEFORE_ENTERED' END AS issue
FROM grades
WHERE (is_published AND published_date IS NULL)
   OR (NOT is_published AND published_date IS NOT NULL)
   OR published_date < date_entered
