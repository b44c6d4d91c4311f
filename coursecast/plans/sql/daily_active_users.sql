-- Distinct learners, enrollments and events per course and day.
SELECT course_id, day, count(DISTINCT user_id) AS n_users,
       count(DISTINCT enrollment_id) AS n_enrollments, count(*) AS n_events
FROM events GROUP BY course_id, day
