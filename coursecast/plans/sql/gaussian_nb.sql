-- Holdout rows scored by Gaussian naive Bayes fitted on the train rows, 20 best features.
SELECT enrollment_id, label, prob_1, CASE WHEN prob_1 > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM nb_scored
