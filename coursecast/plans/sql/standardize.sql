-- Each feature centred and divided by its population deviation (1 if constant).
WITH s AS (SELECT
  avg(c_n_modules) AS m_c_n_modules, CASE WHEN stddev_pop(c_n_modules) > 0 THEN stddev_pop(c_n_modules) ELSE 1 END AS d_c_n_modules,
  avg(c_n_chapters) AS m_c_n_chapters, CASE WHEN stddev_pop(c_n_chapters) > 0 THEN stddev_pop(c_n_chapters) ELSE 1 END AS d_c_n_chapters,
  avg(c_n_problems) AS m_c_n_problems, CASE WHEN stddev_pop(c_n_problems) > 0 THEN stddev_pop(c_n_problems) ELSE 1 END AS d_c_n_problems,
  avg(c_n_videos) AS m_c_n_videos, CASE WHEN stddev_pop(c_n_videos) > 0 THEN stddev_pop(c_n_videos) ELSE 1 END AS d_c_n_videos,
  avg(c_n_discussions) AS m_c_n_discussions, CASE WHEN stddev_pop(c_n_discussions) > 0 THEN stddev_pop(c_n_discussions) ELSE 1 END AS d_c_n_discussions,
  avg(c_n_peergradings) AS m_c_n_peergradings, CASE WHEN stddev_pop(c_n_peergradings) > 0 THEN stddev_pop(c_n_peergradings) ELSE 1 END AS d_c_n_peergradings,
  avg(c_n_users) AS m_c_n_users, CASE WHEN stddev_pop(c_n_users) > 0 THEN stddev_pop(c_n_users) ELSE 1 END AS d_c_n_users,
  avg(c_n_activities) AS m_c_n_activities, CASE WHEN stddev_pop(c_n_activities) > 0 THEN stddev_pop(c_n_activities) ELSE 1 END AS d_c_n_activities,
  avg(c_chapter_coverage) AS m_c_chapter_coverage, CASE WHEN stddev_pop(c_chapter_coverage) > 0 THEN stddev_pop(c_chapter_coverage) ELSE 1 END AS d_c_chapter_coverage,
  avg(c_n_dropouts) AS m_c_n_dropouts, CASE WHEN stddev_pop(c_n_dropouts) > 0 THEN stddev_pop(c_n_dropouts) ELSE 1 END AS d_c_n_dropouts,
  avg(c_max_duration) AS m_c_max_duration, CASE WHEN stddev_pop(c_max_duration) > 0 THEN stddev_pop(c_max_duration) ELSE 1 END AS d_c_max_duration,
  avg(c_avg_duration) AS m_c_avg_duration, CASE WHEN stddev_pop(c_avg_duration) > 0 THEN stddev_pop(c_avg_duration) ELSE 1 END AS d_c_avg_duration,
  avg(c_min_days) AS m_c_min_days, CASE WHEN stddev_pop(c_min_days) > 0 THEN stddev_pop(c_min_days) ELSE 1 END AS d_c_min_days,
  avg(c_avg_days) AS m_c_avg_days, CASE WHEN stddev_pop(c_avg_days) > 0 THEN stddev_pop(c_avg_days) ELSE 1 END AS d_c_avg_days,
  avg(u_n_courses) AS m_u_n_courses, CASE WHEN stddev_pop(u_n_courses) > 0 THEN stddev_pop(u_n_courses) ELSE 1 END AS d_u_n_courses,
  avg(u_min_daily) AS m_u_min_daily, CASE WHEN stddev_pop(u_min_daily) > 0 THEN stddev_pop(u_min_daily) ELSE 1 END AS d_u_min_daily,
  avg(u_max_daily) AS m_u_max_daily, CASE WHEN stddev_pop(u_max_daily) > 0 THEN stddev_pop(u_max_daily) ELSE 1 END AS d_u_max_daily,
  avg(u_avg_daily) AS m_u_avg_daily, CASE WHEN stddev_pop(u_avg_daily) > 0 THEN stddev_pop(u_avg_daily) ELSE 1 END AS d_u_avg_daily,
  avg(u_max_duration) AS m_u_max_duration, CASE WHEN stddev_pop(u_max_duration) > 0 THEN stddev_pop(u_max_duration) ELSE 1 END AS d_u_max_duration,
  avg(u_min_duration) AS m_u_min_duration, CASE WHEN stddev_pop(u_min_duration) > 0 THEN stddev_pop(u_min_duration) ELSE 1 END AS d_u_min_duration,
  avg(u_avg_duration) AS m_u_avg_duration, CASE WHEN stddev_pop(u_avg_duration) > 0 THEN stddev_pop(u_avg_duration) ELSE 1 END AS d_u_avg_duration,
  avg(u_max_days) AS m_u_max_days, CASE WHEN stddev_pop(u_max_days) > 0 THEN stddev_pop(u_max_days) ELSE 1 END AS d_u_max_days,
  avg(u_min_days) AS m_u_min_days, CASE WHEN stddev_pop(u_min_days) > 0 THEN stddev_pop(u_min_days) ELSE 1 END AS d_u_min_days,
  avg(u_avg_days) AS m_u_avg_days, CASE WHEN stddev_pop(u_avg_days) > 0 THEN stddev_pop(u_avg_days) ELSE 1 END AS d_u_avg_days,
  avg(e_max_gap) AS m_e_max_gap, CASE WHEN stddev_pop(e_max_gap) > 0 THEN stddev_pop(e_max_gap) ELSE 1 END AS d_e_max_gap,
  avg(e_min_gap) AS m_e_min_gap, CASE WHEN stddev_pop(e_min_gap) > 0 THEN stddev_pop(e_min_gap) ELSE 1 END AS d_e_min_gap,
  avg(e_avg_gap) AS m_e_avg_gap, CASE WHEN stddev_pop(e_avg_gap) > 0 THEN stddev_pop(e_avg_gap) ELSE 1 END AS d_e_avg_gap,
  avg(e_min_daily) AS m_e_min_daily, CASE WHEN stddev_pop(e_min_daily) > 0 THEN stddev_pop(e_min_daily) ELSE 1 END AS d_e_min_daily,
  avg(e_max_daily) AS m_e_max_daily, CASE WHEN stddev_pop(e_max_daily) > 0 THEN stddev_pop(e_max_daily) ELSE 1 END AS d_e_max_daily,
  avg(e_avg_daily) AS m_e_avg_daily, CASE WHEN stddev_pop(e_avg_daily) > 0 THEN stddev_pop(e_avg_daily) ELSE 1 END AS d_e_avg_daily,
  avg(e_duration) AS m_e_duration, CASE WHEN stddev_pop(e_duration) > 0 THEN stddev_pop(e_duration) ELSE 1 END AS d_e_duration,
  avg(e_n_activities) AS m_e_n_activities, CASE WHEN stddev_pop(e_n_activities) > 0 THEN stddev_pop(e_n_activities) ELSE 1 END AS d_e_n_activities,
  avg(e_n_days) AS m_e_n_days, CASE WHEN stddev_pop(e_n_days) > 0 THEN stddev_pop(e_n_days) ELSE 1 END AS d_e_n_days,
  avg(e_morning_share) AS m_e_morning_share, CASE WHEN stddev_pop(e_morning_share) > 0 THEN stddev_pop(e_morning_share) ELSE 1 END AS d_e_morning_share,
  avg(e_evening_share) AS m_e_evening_share, CASE WHEN stddev_pop(e_evening_share) > 0 THEN stddev_pop(e_evening_share) ELSE 1 END AS d_e_evening_share,
  avg(e_night_share) AS m_e_night_share, CASE WHEN stddev_pop(e_night_share) > 0 THEN stddev_pop(e_night_share) ELSE 1 END AS d_e_night_share,
  avg(e_chapter_coverage) AS m_e_chapter_coverage, CASE WHEN stddev_pop(e_chapter_coverage) > 0 THEN stddev_pop(e_chapter_coverage) ELSE 1 END AS d_e_chapter_coverage,
  avg(e_problem_coverage) AS m_e_problem_coverage, CASE WHEN stddev_pop(e_problem_coverage) > 0 THEN stddev_pop(e_problem_coverage) ELSE 1 END AS d_e_problem_coverage,
  avg(e_video_coverage) AS m_e_video_coverage, CASE WHEN stddev_pop(e_video_coverage) > 0 THEN stddev_pop(e_video_coverage) ELSE 1 END AS d_e_video_coverage,
  avg(e_n_wiki) AS m_e_n_wiki, CASE WHEN stddev_pop(e_n_wiki) > 0 THEN stddev_pop(e_n_wiki) ELSE 1 END AS d_e_n_wiki,
  avg(e_n_discussion) AS m_e_n_discussion, CASE WHEN stddev_pop(e_n_discussion) > 0 THEN stddev_pop(e_n_discussion) ELSE 1 END AS d_e_n_discussion,
  avg(e_n_weekday) AS m_e_n_weekday, CASE WHEN stddev_pop(e_n_weekday) > 0 THEN stddev_pop(e_n_weekday) ELSE 1 END AS d_e_n_weekday,
  avg(e_n_weekend) AS m_e_n_weekend, CASE WHEN stddev_pop(e_n_weekend) > 0 THEN stddev_pop(e_n_weekend) ELSE 1 END AS d_e_n_weekend,
  avg(e_start_lag) AS m_e_start_lag, CASE WHEN stddev_pop(e_start_lag) > 0 THEN stddev_pop(e_start_lag) ELSE 1 END AS d_e_start_lag,
  avg(e_max_streak) AS m_e_max_streak, CASE WHEN stddev_pop(e_max_streak) > 0 THEN stddev_pop(e_max_streak) ELSE 1 END AS d_e_max_streak,
  avg(e_activity_ratio) AS m_e_activity_ratio, CASE WHEN stddev_pop(e_activity_ratio) > 0 THEN stddev_pop(e_activity_ratio) ELSE 1 END AS d_e_activity_ratio,
  avg(e_avg_day_seconds) AS m_e_avg_day_seconds, CASE WHEN stddev_pop(e_avg_day_seconds) > 0 THEN stddev_pop(e_avg_day_seconds) ELSE 1 END AS d_e_avg_day_seconds,
  avg(e_max_day_seconds) AS m_e_max_day_seconds, CASE WHEN stddev_pop(e_max_day_seconds) > 0 THEN stddev_pop(e_max_day_seconds) ELSE 1 END AS d_e_max_day_seconds,
  avg(e_min_day_seconds) AS m_e_min_day_seconds, CASE WHEN stddev_pop(e_min_day_seconds) > 0 THEN stddev_pop(e_min_day_seconds) ELSE 1 END AS d_e_min_day_seconds,
  avg(e_end_lag) AS m_e_end_lag, CASE WHEN stddev_pop(e_end_lag) > 0 THEN stddev_pop(e_end_lag) ELSE 1 END AS d_e_end_lag
  FROM v)
SELECT enrollment_id, label,
  (c_n_modules - m_c_n_modules) / d_c_n_modules AS c_n_modules,
  (c_n_chapters - m_c_n_chapters) / d_c_n_chapters AS c_n_chapters,
  (c_n_problems - m_c_n_problems) / d_c_n_problems AS c_n_problems,
  (c_n_videos - m_c_n_videos) / d_c_n_videos AS c_n_videos,
  (c_n_discussions - m_c_n_discussions) / d_c_n_discussions AS c_n_discussions,
  (c_n_peergradings - m_c_n_peergradings) / d_c_n_peergradings AS c_n_peergradings,
  (c_n_users - m_c_n_users) / d_c_n_users AS c_n_users,
  (c_n_activities - m_c_n_activities) / d_c_n_activities AS c_n_activities,
  (c_chapter_coverage - m_c_chapter_coverage) / d_c_chapter_coverage AS c_chapter_coverage,
  (c_n_dropouts - m_c_n_dropouts) / d_c_n_dropouts AS c_n_dropouts,
  (c_max_duration - m_c_max_duration) / d_c_max_duration AS c_max_duration,
  (c_avg_duration - m_c_avg_duration) / d_c_avg_duration AS c_avg_duration,
  (c_min_days - m_c_min_days) / d_c_min_days AS c_min_days,
  (c_avg_days - m_c_avg_days) / d_c_avg_days AS c_avg_days,
  (u_n_courses - m_u_n_courses) / d_u_n_courses AS u_n_courses,
  (u_min_daily - m_u_min_daily) / d_u_min_daily AS u_min_daily,
  (u_max_daily - m_u_max_daily) / d_u_max_daily AS u_max_daily,
  (u_avg_daily - m_u_avg_daily) / d_u_avg_daily AS u_avg_daily,
  (u_max_duration - m_u_max_duration) / d_u_max_duration AS u_max_duration,
  (u_min_duration - m_u_min_duration) / d_u_min_duration AS u_min_duration,
  (u_avg_duration - m_u_avg_duration) / d_u_avg_duration AS u_avg_duration,
  (u_max_days - m_u_max_days) / d_u_max_days AS u_max_days,
  (u_min_days - m_u_min_days) / d_u_min_days AS u_min_days,
  (u_avg_days - m_u_avg_days) / d_u_avg_days AS u_avg_days,
  (e_max_gap - m_e_max_gap) / d_e_max_gap AS e_max_gap,
  (e_min_gap - m_e_min_gap) / d_e_min_gap AS e_min_gap,
  (e_avg_gap - m_e_avg_gap) / d_e_avg_gap AS e_avg_gap,
  (e_min_daily - m_e_min_daily) / d_e_min_daily AS e_min_daily,
  (e_max_daily - m_e_max_daily) / d_e_max_daily AS e_max_daily,
  (e_avg_daily - m_e_avg_daily) / d_e_avg_daily AS e_avg_daily,
  (e_duration - m_e_duration) / d_e_duration AS e_duration,
  (e_n_activities - m_e_n_activities) / d_e_n_activities AS e_n_activities,
  (e_n_days - m_e_n_days) / d_e_n_days AS e_n_days,
  (e_morning_share - m_e_morning_share) / d_e_morning_share AS e_morning_share,
  (e_evening_share - m_e_evening_share) / d_e_evening_share AS e_evening_share,
  (e_night_share - m_e_night_share) / d_e_night_share AS e_night_share,
  (e_chapter_coverage - m_e_chapter_coverage) / d_e_chapter_coverage AS e_chapter_coverage,
  (e_problem_coverage - m_e_problem_coverage) / d_e_problem_coverage AS e_problem_coverage,
  (e_video_coverage - m_e_video_coverage) / d_e_video_coverage AS e_video_coverage,
  (e_n_wiki - m_e_n_wiki) / d_e_n_wiki AS e_n_wiki,
  (e_n_discussion - m_e_n_discussion) / d_e_n_discussion AS e_n_discussion,
  (e_n_weekday - m_e_n_weekday) / d_e_n_weekday AS e_n_weekday,
  (e_n_weekend - m_e_n_weekend) / d_e_n_weekend AS e_n_weekend,
  (e_start_lag - m_e_start_lag) / d_e_start_lag AS e_start_lag,
  (e_max_streak - m_e_max_streak) / d_e_max_streak AS e_max_streak,
  (e_activity_ratio - m_e_activity_ratio) / d_e_activity_ratio AS e_activity_ratio,
  (e_avg_day_seconds - m_e_avg_day_seconds) / d_e_avg_day_seconds AS e_avg_day_seconds,
  (e_max_day_seconds - m_e_max_day_seconds) / d_e_max_day_seconds AS e_max_day_seconds,
  (e_min_day_seconds - m_e_min_day_seconds) / d_e_min_day_seconds AS e_min_day_seconds,
  (e_end_lag - m_e_end_lag) / d_e_end_lag AS e_end_lag
FROM v, s
