-- The labeled 50-feature table: course, user and enrollment features of every labeled enrollment.
SELECT e.enrollment_id, o.label, cf.* EXCLUDE (course_id), uf.* EXCLUDE (user_id),
       e.* EXCLUDE (enrollment_id, user_id, course_id)
FROM ebase e JOIN outc o USING (enrollment_id)
JOIN cfeat cf ON cf.course_id = e.course_id JOIN ufeat uf ON uf.user_id = e.user_id
