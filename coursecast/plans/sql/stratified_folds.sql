-- Each class ordered by id and cut into 5 contiguous runs, larger runs first.
WITH r AS (
  SELECT enrollment_id, label,
         row_number() OVER (PARTITION BY label ORDER BY enrollment_id) - 1 AS pos,
         count(*) OVER (PARTITION BY label) AS n
  FROM v
), s AS (SELECT *, n // 5 AS q, n % 5 AS rem FROM r)
SELECT enrollment_id, label,
       CAST(CASE WHEN pos < rem * (q + 1) THEN pos // (q + 1)
                 ELSE rem + (pos - rem * (q + 1)) // greatest(q, 1) END AS INTEGER) AS fold
FROM s
