-- One row per enrollment and active day of the clean log.
SELECT enrollment_id, day, n_events, first_ts, last_ts, day_seconds FROM daily
