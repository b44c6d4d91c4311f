-- Per feature and class: rows, mean and population variance.
SELECT feature, label, count(*) AS n, avg(x) AS mean, var_pop(x) AS variance
FROM v_long GROUP BY feature, label
