per AS (
  SELECT feature, position, label, count(*) AS n_c, sum(x) AS obs
  FROM v_long GROUP BY feature, position, label
),
tot AS (SELECT feature, sum(n_c) AS n, sum(obs) AS total FROM per GROUP BY feature),
scores AS (
  SELECT per.feature, per.position,
         CASE WHEN max(tot.total) > 0
              THEN sum(power(obs - n_c * total / n, 2) / (n_c * total / n)) END AS chi2
  FROM per JOIN tot USING (feature)
  GROUP BY per.feature, per.position
),
sel AS (
  SELECT feature FROM (
    SELECT feature, row_number() OVER (ORDER BY chi2 DESC NULLS LAST, position DESC) AS rank
    FROM scores)
  WHERE rank <= 20
),
split AS (
  SELECT enrollment_id,
         CAST(concat('0x', substr(md5(concat('42:', enrollment_id)), 1, 8)) AS BIGINT) % 100 < 70 AS is_train
  FROM v
),
lx AS (
  SELECT l.enrollment_id, l.label, l.feature, l.x, s.is_train
  FROM v_long l JOIN sel USING (feature) JOIN split s USING (enrollment_id)
),
nb_eps AS (
  SELECT 1e-9 * max(vp) AS eps
  FROM (SELECT feature, var_pop(x) AS vp FROM lx WHERE is_train GROUP BY feature)
),
nb_stats AS (
  SELECT label AS c, feature, avg(x) AS m, var_pop(x) + (SELECT eps FROM nb_eps) AS var
  FROM lx WHERE is_train GROUP BY label, feature
),
nb_prior AS (
  SELECT label AS c, ln(count(*) / (SELECT count(*) FROM split WHERE is_train)) AS lp
  FROM v JOIN split USING (enrollment_id) WHERE is_train GROUP BY label
),
nb_joint AS (
  SELECT h.enrollment_id, st.c,
         sum(-0.5 * ln(2 * pi() * st.var) - power(h.x - st.m, 2) / (2 * st.var)) + max(p.lp) AS jl
  FROM lx h JOIN nb_stats st USING (feature) JOIN nb_prior p ON p.c = st.c
  WHERE NOT h.is_train
  GROUP BY h.enrollment_id, st.c
),
nb_scored AS (
  SELECT v.enrollment_id, v.label, 1.0 / (1.0 + exp(j0.jl - j1.jl)) AS prob_1
  FROM v JOIN nb_joint j0 ON j0.enrollment_id = v.enrollment_id AND j0.c = 0
         JOIN nb_joint j1 ON j1.enrollment_id = v.enrollment_id AND j1.c = 1
)
