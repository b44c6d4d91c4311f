-- Rows of the valid labeled table and the number of selected features.
SELECT count(*) AS n_rows, CAST(least(20, 50) AS INTEGER) AS n_features FROM v
