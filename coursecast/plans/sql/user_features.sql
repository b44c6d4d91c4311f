-- The 10 user features of every enrolled user.
SELECT * FROM ufeat
