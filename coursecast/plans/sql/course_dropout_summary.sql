-- Per course: enrollments, known outcomes, dropouts, dropout rate and active enrollments.
SELECT c.course_id,
       CAST(count(e.enrollment_id) AS BIGINT) AS n_enrollments,
       CAST(count(o.label) AS BIGINT) AS n_labeled,
       CAST(count(*) FILTER (WHERE o.label = 1) AS BIGINT) AS n_dropouts,
       CAST(count(*) FILTER (WHERE o.label = 1) AS DOUBLE) / nullif(count(o.label), 0) AS dropout_rate,
       CAST(count(*) FILTER (WHERE e.enrollment_id IN (SELECT enrollment_id FROM log)) AS BIGINT) AS n_active
FROM courses c LEFT JOIN enr e ON e.course_id = c.course_id LEFT JOIN outc o USING (enrollment_id)
GROUP BY c.course_id
