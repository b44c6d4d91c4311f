-- The cleaned events table.
SELECT event_id, enrollment_id, course_id, ts, day, event, module_id, source, client, received_at
FROM events
