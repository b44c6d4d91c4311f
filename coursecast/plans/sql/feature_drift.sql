-- Standardized mean difference of each feature between the labeled and unlabeled cohorts.
WITH ul AS (UNPIVOT (SELECT * EXCLUDE (enrollment_id) FROM u) ON COLUMNS(*) INTO NAME feature VALUE x),
a AS (SELECT feature, avg(x) AS m, var_pop(x) AS s FROM v_long GROUP BY feature),
b AS (SELECT feature, avg(x) AS m, var_pop(x) AS s FROM ul GROUP BY feature)
SELECT a.feature, a.m AS mean_labeled, b.m AS mean_unlabeled,
       CASE WHEN (a.s + b.s) > 0 THEN (b.m - a.m) / sqrt((a.s + b.s) / 2) END AS smd
FROM a JOIN b USING (feature)
