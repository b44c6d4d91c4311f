-- Distinct events with a known name and a known enrollment, at any date.
enr_v AS (SELECT DISTINCT enrollment_id, user_id, course_id FROM enrollments),
events AS (
  SELECT a.event_id, a.enrollment_id, e.course_id, e.user_id, a.ts, CAST(a.ts AS DATE) AS day,
         lower(trim(a.event)) AS event, a.module_id, a.source, a.client, a.received_at
  FROM (SELECT DISTINCT * FROM activity) a JOIN enr_v e USING (enrollment_id)
  WHERE lower(trim(a.event)) IN ('access', 'problem', 'video', 'page_close', 'navigate', 'discussion', 'wiki')
)
