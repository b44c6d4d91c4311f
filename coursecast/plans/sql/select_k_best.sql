-- The 20 features with the highest chi-squared score; ties to the higher position.
WITH per AS (
  SELECT feature, position, label, count(*) AS n_c, sum(x) AS obs
  FROM v_long GROUP BY feature, position, label
), tot AS (
  SELECT feature, sum(n_c) AS n, sum(obs) AS total FROM per GROUP BY feature
), scores AS (
  SELECT per.feature, per.position,
         CASE WHEN max(tot.total) > 0
              THEN sum(power(obs - n_c * total / n, 2) / (n_c * total / n)) END AS chi2
  FROM per JOIN tot USING (feature)
  GROUP BY per.feature, per.position
), ranked AS (
  SELECT feature, CAST(position AS INTEGER) AS position,
         CAST(row_number() OVER (ORDER BY chi2 DESC NULLS LAST, position DESC) AS INTEGER) AS rank
  FROM scores
)
SELECT * FROM ranked WHERE rank <= 20
