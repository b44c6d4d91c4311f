-- Distinct enrollments, outcomes, modules; the clean log; the daily roll-up;
-- and every enrollment with its rhythm, coverage and timing statistics.
enr AS (SELECT DISTINCT enrollment_id, user_id, course_id FROM enrollments),
outc AS (SELECT DISTINCT enrollment_id, label FROM outcomes),
mods AS (SELECT DISTINCT module_id, course_id, lower(trim(category)) AS category FROM modules),
ev AS (
  SELECT DISTINCT event_id, enrollment_id, ts, lower(trim(event)) AS event, module_id
  FROM activity WHERE event IS NOT NULL
),
log AS (
  SELECT ev.*, enr.user_id, enr.course_id, CAST(ev.ts AS DATE) AS day, c.start_date, c.end_date
  FROM ev JOIN enr USING (enrollment_id) JOIN courses c ON c.course_id = enr.course_id
  WHERE CAST(ev.ts AS DATE) BETWEEN c.start_date AND c.end_date
),
daily AS (
  SELECT enrollment_id, day, count(*) AS n_events, min(ts) AS first_ts, max(ts) AS last_ts,
         CAST((epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS BIGINT) AS day_seconds,
         count(*) FILTER (WHERE hour(ts) BETWEEN 6 AND 11) AS n_morning,
         count(*) FILTER (WHERE hour(ts) BETWEEN 18 AND 23) AS n_evening,
         count(*) FILTER (WHERE hour(ts) BETWEEN 0 AND 5) AS n_night,
         count(*) FILTER (WHERE event = 'wiki') AS n_wiki,
         count(*) FILTER (WHERE event = 'discussion') AS n_discussion
  FROM log GROUP BY enrollment_id, day
),
g AS (
  SELECT *, day - lag(day) OVER (PARTITION BY enrollment_id ORDER BY day) AS gap,
         day - CAST(row_number() OVER (PARTITION BY enrollment_id ORDER BY day) AS INTEGER) AS run
  FROM daily
),
streaks AS (
  SELECT enrollment_id, max(len) AS max_streak
  FROM (SELECT enrollment_id, run, count(*) AS len FROM g GROUP BY enrollment_id, run)
  GROUP BY enrollment_id
),
rhythm AS (
  SELECT enrollment_id, max(gap) AS max_gap, min(gap) AS min_gap, avg(gap) AS avg_gap,
         min(n_events) AS min_daily, max(n_events) AS max_daily, avg(n_events) AS avg_daily,
         min(day) AS first_day, max(day) AS last_day, sum(n_events) AS n_act, count(*) AS n_days,
         sum(n_morning) AS n_morning, sum(n_evening) AS n_evening, sum(n_night) AS n_night,
         sum(n_wiki) AS n_wiki, sum(n_discussion) AS n_discussion,
         sum(n_events) FILTER (WHERE isodow(day) <= 5) AS n_weekday,
         sum(n_events) FILTER (WHERE isodow(day) >= 6) AS n_weekend,
         avg(day_seconds) AS avg_sec, max(day_seconds) AS max_sec, min(day_seconds) AS min_sec
  FROM g GROUP BY enrollment_id
),
mod_counts AS (
  SELECT course_id, count(*) AS n_modules,
         count(*) FILTER (WHERE category = 'chapter') AS m_chapter,
         count(*) FILTER (WHERE category = 'problem') AS m_problem,
         count(*) FILTER (WHERE category = 'video') AS m_video,
         count(*) FILTER (WHERE category = 'discussion') AS m_discussion,
         count(*) FILTER (WHERE category = 'peergrading') AS m_peergrading
  FROM mods GROUP BY course_id
),
touched AS (
  SELECT enrollment_id,
         count(DISTINCT module_id) FILTER (WHERE category = 'chapter') AS t_chapter,
         count(DISTINCT module_id) FILTER (WHERE category = 'problem') AS t_problem,
         count(DISTINCT module_id) FILTER (WHERE category = 'video') AS t_video
  FROM (SELECT log.enrollment_id, log.module_id, mods.category
        FROM log JOIN mods ON log.module_id = mods.module_id AND log.course_id = mods.course_id)
  GROUP BY enrollment_id
),
ebase0 AS (
  SELECT enr.enrollment_id, enr.user_id, enr.course_id, r.*, t.t_chapter, t.t_problem, t.t_video,
         mc.m_chapter, mc.m_problem, mc.m_video, c.start_date, c.end_date,
         coalesce(r.n_act, 0) AS acts
  FROM enr LEFT JOIN rhythm r USING (enrollment_id) LEFT JOIN touched t USING (enrollment_id)
       LEFT JOIN mod_counts mc ON mc.course_id = enr.course_id
       LEFT JOIN courses c ON c.course_id = enr.course_id
),
ebase AS (
  SELECT b.enrollment_id, b.user_id, b.course_id,
    coalesce(CAST(max_gap AS DOUBLE), 0) AS e_max_gap,
    coalesce(CAST(min_gap AS DOUBLE), 0) AS e_min_gap,
    coalesce(CAST(avg_gap AS DOUBLE), 0) AS e_avg_gap,
    coalesce(CAST(min_daily AS DOUBLE), 0) AS e_min_daily,
    coalesce(CAST(max_daily AS DOUBLE), 0) AS e_max_daily,
    coalesce(CAST(avg_daily AS DOUBLE), 0) AS e_avg_daily,
    CAST(CASE WHEN n_days IS NULL THEN 0 ELSE (last_day - first_day) + 1 END AS DOUBLE) AS e_duration,
    CAST(acts AS DOUBLE) AS e_n_activities,
    coalesce(CAST(n_days AS DOUBLE), 0) AS e_n_days,
    coalesce(CAST(n_morning AS DOUBLE) / nullif(acts, 0), 0) AS e_morning_share,
    coalesce(CAST(n_evening AS DOUBLE) / nullif(acts, 0), 0) AS e_evening_share,
    coalesce(CAST(n_night AS DOUBLE) / nullif(acts, 0), 0) AS e_night_share,
    coalesce(CAST(t_chapter AS DOUBLE) / nullif(m_chapter, 0), 0) AS e_chapter_coverage,
    coalesce(CAST(t_problem AS DOUBLE) / nullif(m_problem, 0), 0) AS e_problem_coverage,
    coalesce(CAST(t_video AS DOUBLE) / nullif(m_video, 0), 0) AS e_video_coverage,
    coalesce(CAST(n_wiki AS DOUBLE), 0) AS e_n_wiki,
    coalesce(CAST(n_discussion AS DOUBLE), 0) AS e_n_discussion,
    coalesce(CAST(n_weekday AS DOUBLE), 0) AS e_n_weekday,
    coalesce(CAST(n_weekend AS DOUBLE), 0) AS e_n_weekend,
    CAST(CASE WHEN n_days IS NULL THEN 0 ELSE first_day - start_date END AS DOUBLE) AS e_start_lag,
    coalesce(CAST(s.max_streak AS DOUBLE), 0) AS e_max_streak,
    coalesce(acts / nullif(avg(acts) OVER (PARTITION BY b.course_id), 0), 0) AS e_activity_ratio,
    coalesce(CAST(avg_sec AS DOUBLE), 0) AS e_avg_day_seconds,
    coalesce(CAST(max_sec AS DOUBLE), 0) AS e_max_day_seconds,
    coalesce(CAST(min_sec AS DOUBLE), 0) AS e_min_day_seconds,
    CAST(CASE WHEN n_days IS NULL THEN 0 ELSE end_date - last_day END AS DOUBLE) AS e_end_lag
  FROM ebase0 b LEFT JOIN streaks s USING (enrollment_id)
),
cfeat AS (
  SELECT c.course_id,
    CAST(coalesce(mc.n_modules, 0) AS DOUBLE) AS c_n_modules,
    CAST(coalesce(mc.m_chapter, 0) AS DOUBLE) AS c_n_chapters,
    CAST(coalesce(mc.m_problem, 0) AS DOUBLE) AS c_n_problems,
    CAST(coalesce(mc.m_video, 0) AS DOUBLE) AS c_n_videos,
    CAST(coalesce(mc.m_discussion, 0) AS DOUBLE) AS c_n_discussions,
    CAST(coalesce(mc.m_peergrading, 0) AS DOUBLE) AS c_n_peergradings,
    CAST(coalesce(pc.users, 0) AS DOUBLE) AS c_n_users,
    CAST(coalesce(pc.acts, 0) AS DOUBLE) AS c_n_activities,
    coalesce(CAST(ch.seen AS DOUBLE) / nullif(mc.m_chapter, 0), 0) AS c_chapter_coverage,
    CAST(coalesce(dr.dropouts, 0) AS DOUBLE) AS c_n_dropouts,
    CAST(coalesce(pc.max_dur, 0) AS DOUBLE) AS c_max_duration,
    CAST(coalesce(pc.avg_dur, 0) AS DOUBLE) AS c_avg_duration,
    CAST(coalesce(pc.min_days, 0) AS DOUBLE) AS c_min_days,
    CAST(coalesce(pc.avg_days, 0) AS DOUBLE) AS c_avg_days
  FROM courses c
  LEFT JOIN mod_counts mc ON mc.course_id = c.course_id
  LEFT JOIN (SELECT course_id, count(DISTINCT user_id) AS users, sum(e_n_activities) AS acts,
                    max(e_duration) AS max_dur, avg(e_duration) AS avg_dur,
                    min(e_n_days) AS min_days, avg(e_n_days) AS avg_days
             FROM ebase GROUP BY course_id) pc ON pc.course_id = c.course_id
  LEFT JOIN (SELECT log.course_id, count(DISTINCT log.module_id) AS seen
             FROM log JOIN mods ON log.module_id = mods.module_id AND log.course_id = mods.course_id
             WHERE mods.category = 'chapter' GROUP BY log.course_id) ch ON ch.course_id = c.course_id
  LEFT JOIN (SELECT enr.course_id, count(*) FILTER (WHERE outc.label = 1) AS dropouts
             FROM outc JOIN enr USING (enrollment_id) GROUP BY enr.course_id) dr
         ON dr.course_id = c.course_id
),
ufeat AS (
  SELECT p.user_id,
    CAST(p.courses AS DOUBLE) AS u_n_courses,
    CAST(coalesce(d.min_daily, 0) AS DOUBLE) AS u_min_daily,
    CAST(coalesce(d.max_daily, 0) AS DOUBLE) AS u_max_daily,
    CAST(coalesce(d.avg_daily, 0) AS DOUBLE) AS u_avg_daily,
    CAST(p.max_dur AS DOUBLE) AS u_max_duration, CAST(p.min_dur AS DOUBLE) AS u_min_duration,
    CAST(p.avg_dur AS DOUBLE) AS u_avg_duration, CAST(p.max_days AS DOUBLE) AS u_max_days,
    CAST(p.min_days AS DOUBLE) AS u_min_days, CAST(p.avg_days AS DOUBLE) AS u_avg_days
  FROM (SELECT user_id, count(DISTINCT course_id) AS courses,
               max(e_duration) AS max_dur, min(e_duration) AS min_dur, avg(e_duration) AS avg_dur,
               max(e_n_days) AS max_days, min(e_n_days) AS min_days, avg(e_n_days) AS avg_days
        FROM ebase GROUP BY user_id) p
  LEFT JOIN (SELECT user_id, min(n) AS min_daily, max(n) AS max_daily, avg(n) AS avg_daily
             FROM (SELECT user_id, day, count(*) AS n FROM log GROUP BY user_id, day)
             GROUP BY user_id) d ON d.user_id = p.user_id
)
