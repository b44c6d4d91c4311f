-- The 50-feature table of enrollments without an outcome.
SELECT e.enrollment_id, cf.* EXCLUDE (course_id), uf.* EXCLUDE (user_id),
       e.* EXCLUDE (enrollment_id, user_id, course_id)
FROM ebase e JOIN cfeat cf ON cf.course_id = e.course_id JOIN ufeat uf ON uf.user_id = e.user_id
WHERE e.enrollment_id NOT IN (SELECT enrollment_id FROM outc)
