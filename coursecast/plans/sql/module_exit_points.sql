-- Modules reached by enrollments with a known outcome, and those that dropouts touched last.
WITH touches AS (
  SELECT log.enrollment_id, log.course_id, log.module_id, mods.category, outc.label,
         row_number() OVER (PARTITION BY log.enrollment_id ORDER BY log.ts DESC, log.event_id DESC) AS back
  FROM log JOIN mods ON mods.module_id = log.module_id AND mods.course_id = log.course_id
       JOIN outc ON outc.enrollment_id = log.enrollment_id
  WHERE outc.label IN (0, 1)
)
SELECT course_id, module_id, category, count(DISTINCT enrollment_id) AS n_reached,
       count(*) FILTER (WHERE back = 1 AND label = 1) AS n_exits,
       count(*) FILTER (WHERE back = 1 AND label = 1) / count(DISTINCT enrollment_id) AS exit_rate
FROM touches GROUP BY course_id, module_id, category
