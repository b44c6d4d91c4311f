-- Per course and teaching day, the started enrollments that act then or later.
, ended AS (
  SELECT enrollment_id, course_id, max(day) AS last_day FROM log GROUP BY ALL
), days AS (
  SELECT course_id, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM courses
)
SELECT course_id, day, count(*) AS n_started, count(*) FILTER (WHERE last_day >= day) AS n_remaining,
       count(*) FILTER (WHERE last_day >= day) / count(*) AS retention
FROM days JOIN ended USING (course_id) GROUP BY course_id, day
