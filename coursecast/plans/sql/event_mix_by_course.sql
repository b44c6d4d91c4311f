-- Events of each kind per course with the enrollments producing them.
SELECT course_id, event, count(*) AS n_events, count(DISTINCT enrollment_id) AS n_enrollments
FROM events GROUP BY course_id, event
