-- The ten modules of each course touched by the most distinct enrollments.
WITH m AS (SELECT DISTINCT module_id, course_id, lower(trim(category)) AS category FROM modules),
usage AS (
  SELECT ev.course_id, ev.module_id, count(DISTINCT ev.enrollment_id) AS n_enrollments,
         count(*) AS n_events
  FROM events ev JOIN m ON m.module_id = ev.module_id AND m.course_id = ev.course_id
  GROUP BY ev.course_id, ev.module_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY course_id ORDER BY n_enrollments DESC, module_id)
                 AS INTEGER) AS rank
  FROM usage
)
SELECT r.course_id, r.rank, r.module_id, m.category, r.n_enrollments, r.n_events
FROM ranked r JOIN m USING (module_id) WHERE r.rank <= 10
