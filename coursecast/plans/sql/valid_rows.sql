-- Valid labeled rows (v) and valid unlabeled rows (u), once per enrollment:
-- every feature present, finite and non-negative, and a label of 0 or 1.
v AS (
  SELECT DISTINCT enrollment_id, label,
    c_n_modules, c_n_chapters, c_n_problems, c_n_videos, c_n_discussions, c_n_peergradings,
    c_n_users, c_n_activities, c_chapter_coverage, c_n_dropouts, c_max_duration,
    c_avg_duration, c_min_days, c_avg_days, u_n_courses, u_min_daily, u_max_daily,
    u_avg_daily, u_max_duration, u_min_duration, u_avg_duration, u_max_days, u_min_days,
    u_avg_days, e_max_gap, e_min_gap, e_avg_gap, e_min_daily, e_max_daily, e_avg_daily,
    e_duration, e_n_activities, e_n_days, e_morning_share, e_evening_share, e_night_share,
    e_chapter_coverage, e_problem_coverage, e_video_coverage, e_n_wiki, e_n_discussion,
    e_n_weekday, e_n_weekend, e_start_lag, e_max_streak, e_activity_ratio, e_avg_day_seconds,
    e_max_day_seconds, e_min_day_seconds, e_end_lag
  FROM features_labeled
  WHERE label IN (0, 1) AND
    isfinite(c_n_modules) AND c_n_modules >= 0 AND isfinite(c_n_chapters) AND c_n_chapters >= 0 AND
    isfinite(c_n_problems) AND c_n_problems >= 0 AND isfinite(c_n_videos) AND c_n_videos >= 0 AND
    isfinite(c_n_discussions) AND c_n_discussions >= 0 AND
    isfinite(c_n_peergradings) AND c_n_peergradings >= 0 AND
    isfinite(c_n_users) AND c_n_users >= 0 AND isfinite(c_n_activities) AND c_n_activities >= 0 AND
    isfinite(c_chapter_coverage) AND c_chapter_coverage >= 0 AND
    isfinite(c_n_dropouts) AND c_n_dropouts >= 0 AND
    isfinite(c_max_duration) AND c_max_duration >= 0 AND
    isfinite(c_avg_duration) AND c_avg_duration >= 0 AND
    isfinite(c_min_days) AND c_min_days >= 0 AND isfinite(c_avg_days) AND c_avg_days >= 0 AND
    isfinite(u_n_courses) AND u_n_courses >= 0 AND isfinite(u_min_daily) AND u_min_daily >= 0 AND
    isfinite(u_max_daily) AND u_max_daily >= 0 AND isfinite(u_avg_daily) AND u_avg_daily >= 0 AND
    isfinite(u_max_duration) AND u_max_duration >= 0 AND
    isfinite(u_min_duration) AND u_min_duration >= 0 AND
    isfinite(u_avg_duration) AND u_avg_duration >= 0 AND
    isfinite(u_max_days) AND u_max_days >= 0 AND isfinite(u_min_days) AND u_min_days >= 0 AND
    isfinite(u_avg_days) AND u_avg_days >= 0 AND isfinite(e_max_gap) AND e_max_gap >= 0 AND
    isfinite(e_min_gap) AND e_min_gap >= 0 AND isfinite(e_avg_gap) AND e_avg_gap >= 0 AND
    isfinite(e_min_daily) AND e_min_daily >= 0 AND isfinite(e_max_daily) AND e_max_daily >= 0 AND
    isfinite(e_avg_daily) AND e_avg_daily >= 0 AND isfinite(e_duration) AND e_duration >= 0 AND
    isfinite(e_n_activities) AND e_n_activities >= 0 AND isfinite(e_n_days) AND e_n_days >= 0 AND
    isfinite(e_morning_share) AND e_morning_share >= 0 AND
    isfinite(e_evening_share) AND e_evening_share >= 0 AND
    isfinite(e_night_share) AND e_night_share >= 0 AND
    isfinite(e_chapter_coverage) AND e_chapter_coverage >= 0 AND
    isfinite(e_problem_coverage) AND e_problem_coverage >= 0 AND
    isfinite(e_video_coverage) AND e_video_coverage >= 0 AND
    isfinite(e_n_wiki) AND e_n_wiki >= 0 AND isfinite(e_n_discussion) AND e_n_discussion >= 0 AND
    isfinite(e_n_weekday) AND e_n_weekday >= 0 AND isfinite(e_n_weekend) AND e_n_weekend >= 0 AND
    isfinite(e_start_lag) AND e_start_lag >= 0 AND isfinite(e_max_streak) AND e_max_streak >= 0 AND
    isfinite(e_activity_ratio) AND e_activity_ratio >= 0 AND
    isfinite(e_avg_day_seconds) AND e_avg_day_seconds >= 0 AND
    isfinite(e_max_day_seconds) AND e_max_day_seconds >= 0 AND
    isfinite(e_min_day_seconds) AND e_min_day_seconds >= 0 AND
    isfinite(e_end_lag) AND e_end_lag >= 0
),
u AS (
  SELECT DISTINCT enrollment_id,
    c_n_modules, c_n_chapters, c_n_problems, c_n_videos, c_n_discussions, c_n_peergradings,
    c_n_users, c_n_activities, c_chapter_coverage, c_n_dropouts, c_max_duration,
    c_avg_duration, c_min_days, c_avg_days, u_n_courses, u_min_daily, u_max_daily,
    u_avg_daily, u_max_duration, u_min_duration, u_avg_duration, u_max_days, u_min_days,
    u_avg_days, e_max_gap, e_min_gap, e_avg_gap, e_min_daily, e_max_daily, e_avg_daily,
    e_duration, e_n_activities, e_n_days, e_morning_share, e_evening_share, e_night_share,
    e_chapter_coverage, e_problem_coverage, e_video_coverage, e_n_wiki, e_n_discussion,
    e_n_weekday, e_n_weekend, e_start_lag, e_max_streak, e_activity_ratio, e_avg_day_seconds,
    e_max_day_seconds, e_min_day_seconds, e_end_lag
  FROM features_unlabeled
  WHERE
    isfinite(c_n_modules) AND c_n_modules >= 0 AND isfinite(c_n_chapters) AND c_n_chapters >= 0 AND
    isfinite(c_n_problems) AND c_n_problems >= 0 AND isfinite(c_n_videos) AND c_n_videos >= 0 AND
    isfinite(c_n_discussions) AND c_n_discussions >= 0 AND
    isfinite(c_n_peergradings) AND c_n_peergradings >= 0 AND
    isfinite(c_n_users) AND c_n_users >= 0 AND isfinite(c_n_activities) AND c_n_activities >= 0 AND
    isfinite(c_chapter_coverage) AND c_chapter_coverage >= 0 AND
    isfinite(c_n_dropouts) AND c_n_dropouts >= 0 AND
    isfinite(c_max_duration) AND c_max_duration >= 0 AND
    isfinite(c_avg_duration) AND c_avg_duration >= 0 AND
    isfinite(c_min_days) AND c_min_days >= 0 AND isfinite(c_avg_days) AND c_avg_days >= 0 AND
    isfinite(u_n_courses) AND u_n_courses >= 0 AND isfinite(u_min_daily) AND u_min_daily >= 0 AND
    isfinite(u_max_daily) AND u_max_daily >= 0 AND isfinite(u_avg_daily) AND u_avg_daily >= 0 AND
    isfinite(u_max_duration) AND u_max_duration >= 0 AND
    isfinite(u_min_duration) AND u_min_duration >= 0 AND
    isfinite(u_avg_duration) AND u_avg_duration >= 0 AND
    isfinite(u_max_days) AND u_max_days >= 0 AND isfinite(u_min_days) AND u_min_days >= 0 AND
    isfinite(u_avg_days) AND u_avg_days >= 0 AND isfinite(e_max_gap) AND e_max_gap >= 0 AND
    isfinite(e_min_gap) AND e_min_gap >= 0 AND isfinite(e_avg_gap) AND e_avg_gap >= 0 AND
    isfinite(e_min_daily) AND e_min_daily >= 0 AND isfinite(e_max_daily) AND e_max_daily >= 0 AND
    isfinite(e_avg_daily) AND e_avg_daily >= 0 AND isfinite(e_duration) AND e_duration >= 0 AND
    isfinite(e_n_activities) AND e_n_activities >= 0 AND isfinite(e_n_days) AND e_n_days >= 0 AND
    isfinite(e_morning_share) AND e_morning_share >= 0 AND
    isfinite(e_evening_share) AND e_evening_share >= 0 AND
    isfinite(e_night_share) AND e_night_share >= 0 AND
    isfinite(e_chapter_coverage) AND e_chapter_coverage >= 0 AND
    isfinite(e_problem_coverage) AND e_problem_coverage >= 0 AND
    isfinite(e_video_coverage) AND e_video_coverage >= 0 AND
    isfinite(e_n_wiki) AND e_n_wiki >= 0 AND isfinite(e_n_discussion) AND e_n_discussion >= 0 AND
    isfinite(e_n_weekday) AND e_n_weekday >= 0 AND isfinite(e_n_weekend) AND e_n_weekend >= 0 AND
    isfinite(e_start_lag) AND e_start_lag >= 0 AND isfinite(e_max_streak) AND e_max_streak >= 0 AND
    isfinite(e_activity_ratio) AND e_activity_ratio >= 0 AND
    isfinite(e_avg_day_seconds) AND e_avg_day_seconds >= 0 AND
    isfinite(e_max_day_seconds) AND e_max_day_seconds >= 0 AND
    isfinite(e_min_day_seconds) AND e_min_day_seconds >= 0 AND
    isfinite(e_end_lag) AND e_end_lag >= 0
),
-- v as (enrollment_id, label, feature, position, x): one row per feature value.
v_long AS (
  SELECT enrollment_id, label, feature,
         list_position(['c_n_modules', 'c_n_chapters', 'c_n_problems', 'c_n_videos', 'c_n_discussions', 'c_n_peergradings', 'c_n_users', 'c_n_activities', 'c_chapter_coverage', 'c_n_dropouts', 'c_max_duration', 'c_avg_duration', 'c_min_days', 'c_avg_days', 'u_n_courses', 'u_min_daily', 'u_max_daily', 'u_avg_daily', 'u_max_duration', 'u_min_duration', 'u_avg_duration', 'u_max_days', 'u_min_days', 'u_avg_days', 'e_max_gap', 'e_min_gap', 'e_avg_gap', 'e_min_daily', 'e_max_daily', 'e_avg_daily', 'e_duration', 'e_n_activities', 'e_n_days', 'e_morning_share', 'e_evening_share', 'e_night_share', 'e_chapter_coverage', 'e_problem_coverage', 'e_video_coverage', 'e_n_wiki', 'e_n_discussion', 'e_n_weekday', 'e_n_weekend', 'e_start_lag', 'e_max_streak', 'e_activity_ratio', 'e_avg_day_seconds', 'e_max_day_seconds', 'e_min_day_seconds', 'e_end_lag'], feature) - 1 AS position, x
  FROM (UNPIVOT v ON
    c_n_modules, c_n_chapters, c_n_problems, c_n_videos, c_n_discussions, c_n_peergradings,
    c_n_users, c_n_activities, c_chapter_coverage, c_n_dropouts, c_max_duration,
    c_avg_duration, c_min_days, c_avg_days, u_n_courses, u_min_daily, u_max_daily,
    u_avg_daily, u_max_duration, u_min_duration, u_avg_duration, u_max_days, u_min_days,
    u_avg_days, e_max_gap, e_min_gap, e_avg_gap, e_min_daily, e_max_daily, e_avg_daily,
    e_duration, e_n_activities, e_n_days, e_morning_share, e_evening_share, e_night_share,
    e_chapter_coverage, e_problem_coverage, e_video_coverage, e_n_wiki, e_n_discussion,
    e_n_weekday, e_n_weekend, e_start_lag, e_max_streak, e_activity_ratio, e_avg_day_seconds,
    e_max_day_seconds, e_min_day_seconds, e_end_lag
        INTO NAME feature VALUE x)
)
