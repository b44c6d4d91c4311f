-- Chi-squared score of each feature from its per-class sums.
WITH per AS (
  SELECT feature, position, label, count(*) AS n_c, sum(x) AS obs
  FROM v_long GROUP BY feature, position, label
), tot AS (
  SELECT feature, sum(n_c) AS n, sum(obs) AS total FROM per GROUP BY feature
)
SELECT per.feature, CAST(per.position AS INTEGER) AS position,
       CASE WHEN max(tot.total) > 0
            THEN sum(power(obs - n_c * total / n, 2) / (n_c * total / n)) END AS chi2
FROM per JOIN tot USING (feature)
GROUP BY per.feature, per.position
