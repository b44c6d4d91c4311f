-- Accuracy, ROC AUC and Matthews correlation of naive Bayes on the holdout rows.
WITH s AS (SELECT label, prob_1, CASE WHEN prob_1 > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM nb_scored),
c AS (
  SELECT count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS acc,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS DOUBLE) AS fn
  FROM s
),
curve AS (
  SELECT pos, neg, sum(pos) OVER (ORDER BY t DESC) AS tp_cum, sum(pos) OVER () AS p, sum(neg) OVER () AS q
  FROM (SELECT prob_1 AS t, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY prob_1)
),
auc AS (SELECT CASE WHEN max(p) > 0 AND max(q) > 0
                    THEN sum(neg * (tp_cum - pos / 2.0)) / (max(p) * max(q)) END AS auc FROM curve),
chi AS (
  SELECT *, (
      CASE WHEN (tp + fn) * (tp + fp) > 0 THEN power(tp - (tp + fn) * (tp + fp) / n, 2) / ((tp + fn) * (tp + fp) / n) ELSE 0 END
    + CASE WHEN (tp + fn) * (tn + fn) > 0 THEN power(fn - (tp + fn) * (tn + fn) / n, 2) / ((tp + fn) * (tn + fn) / n) ELSE 0 END
    + CASE WHEN (tn + fp) * (tp + fp) > 0 THEN power(fp - (tn + fp) * (tp + fp) / n, 2) / ((tn + fp) * (tp + fp) / n) ELSE 0 END
    + CASE WHEN (tn + fp) * (tn + fn) > 0 THEN power(tn - (tn + fp) * (tn + fn) / n, 2) / ((tn + fp) * (tn + fn) / n) ELSE 0 END
  ) AS statistic FROM c
)
SELECT chi.n AS n_holdout, chi.acc AS accuracy, auc.auc,
       CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
            THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc,
       sqrt(statistic / n) AS abs_mcc
FROM chi, auc
