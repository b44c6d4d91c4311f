-- Per arrival day: distinct events, those more than an hour late, and the largest delay.
SELECT CAST(received_at AS DATE) AS arrival_day, count(*) AS n_events,
       count(*) FILTER (WHERE received_at > ts + INTERVAL 1 HOUR) AS n_late,
       CAST(max((epoch_us(received_at) - epoch_us(ts)) // 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT DISTINCT event_id, ts, received_at FROM activity)
GROUP BY CAST(received_at AS DATE)
