-- Holdout rows voted by their 50 nearest train rows (Euclidean distance over
-- the 20 best features; ties to the smaller id; a tied vote gives 0).
WITH dist AS (
  SELECT q.enrollment_id AS qid, t.enrollment_id AS tid,
         round(sqrt(sum(power(q.x - t.x, 2))), 9) AS d
  FROM lx q JOIN lx t ON q.feature = t.feature AND NOT q.is_train AND t.is_train
  GROUP BY q.enrollment_id, t.enrollment_id
),
ranked AS (
  SELECT qid, tid, row_number() OVER (PARTITION BY qid ORDER BY d, tid) AS r FROM dist
),
votes AS (
  SELECT r.qid, CAST(sum(v.label) AS INTEGER) AS votes_1
  FROM ranked r JOIN v ON v.enrollment_id = r.tid WHERE r.r <= 50 GROUP BY r.qid
)
SELECT v.enrollment_id, v.label, votes.votes_1,
       CASE WHEN votes.votes_1 > 25 THEN 1.0 ELSE 0.0 END AS prediction
FROM votes JOIN v ON v.enrollment_id = votes.qid
