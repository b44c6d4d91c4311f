-- The 26 enrollment features of every distinct enrollment.
SELECT * EXCLUDE (user_id, course_id) FROM ebase
