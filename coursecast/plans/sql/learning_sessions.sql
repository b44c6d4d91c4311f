-- A session opens where more than 30 minutes lie between an event and the one before.
WITH spaced AS (
  SELECT enrollment_id, ts, lag(ts) OVER (PARTITION BY enrollment_id ORDER BY ts) AS before FROM log
),
numbered AS (
  SELECT enrollment_id, ts,
         sum(CASE WHEN before IS NULL OR ts > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
           OVER (PARTITION BY enrollment_id ORDER BY ts) AS session
  FROM spaced
)
SELECT enrollment_id, CAST(session AS BIGINT) AS session, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS n_events,
       CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS BIGINT) AS session_seconds
FROM numbered GROUP BY enrollment_id, session
