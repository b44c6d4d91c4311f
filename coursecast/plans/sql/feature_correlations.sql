-- Pearson correlation of every pair of features (position_a < position_b).
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN max(a.x) > min(a.x) AND max(b.x) > min(b.x) THEN corr(a.x, b.x) END AS correlation
FROM v_long a JOIN v_long b ON a.enrollment_id = b.enrollment_id AND a.position < b.position
GROUP BY a.feature, b.feature
