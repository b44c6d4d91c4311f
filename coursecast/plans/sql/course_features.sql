-- The 14 course features of every course in the catalogue.
SELECT * FROM cfeat
