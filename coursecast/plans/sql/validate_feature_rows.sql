-- Per enrollment: copies, validity and the first failing check.
WITH checked AS (
  SELECT enrollment_id,
         CASE WHEN
    c_n_modules IS NULL OR c_n_chapters IS NULL OR c_n_problems IS NULL OR c_n_videos IS NULL OR
    c_n_discussions IS NULL OR c_n_peergradings IS NULL OR c_n_users IS NULL OR
    c_n_activities IS NULL OR c_chapter_coverage IS NULL OR c_n_dropouts IS NULL OR
    c_max_duration IS NULL OR c_avg_duration IS NULL OR c_min_days IS NULL OR c_avg_days IS NULL OR
    u_n_courses IS NULL OR u_min_daily IS NULL OR u_max_daily IS NULL OR u_avg_daily IS NULL OR
    u_max_duration IS NULL OR u_min_duration IS NULL OR u_avg_duration IS NULL OR
    u_max_days IS NULL OR u_min_days IS NULL OR u_avg_days IS NULL OR e_max_gap IS NULL OR
    e_min_gap IS NULL OR e_avg_gap IS NULL OR e_min_daily IS NULL OR e_max_daily IS NULL OR
    e_avg_daily IS NULL OR e_duration IS NULL OR e_n_activities IS NULL OR e_n_days IS NULL OR
    e_morning_share IS NULL OR e_evening_share IS NULL OR e_night_share IS NULL OR
    e_chapter_coverage IS NULL OR e_problem_coverage IS NULL OR e_video_coverage IS NULL OR
    e_n_wiki IS NULL OR e_n_discussion IS NULL OR e_n_weekday IS NULL OR e_n_weekend IS NULL OR
    e_start_lag IS NULL OR e_max_streak IS NULL OR e_activity_ratio IS NULL OR
    e_avg_day_seconds IS NULL OR e_max_day_seconds IS NULL OR e_min_day_seconds IS NULL OR
    e_end_lag IS NULL
              THEN 'null_value'
              WHEN
    NOT isfinite(c_n_modules) OR NOT isfinite(c_n_chapters) OR NOT isfinite(c_n_problems) OR
    NOT isfinite(c_n_videos) OR NOT isfinite(c_n_discussions) OR NOT isfinite(c_n_peergradings) OR
    NOT isfinite(c_n_users) OR NOT isfinite(c_n_activities) OR NOT isfinite(c_chapter_coverage) OR
    NOT isfinite(c_n_dropouts) OR NOT isfinite(c_max_duration) OR NOT isfinite(c_avg_duration) OR
    NOT isfinite(c_min_days) OR NOT isfinite(c_avg_days) OR NOT isfinite(u_n_courses) OR
    NOT isfinite(u_min_daily) OR NOT isfinite(u_max_daily) OR NOT isfinite(u_avg_daily) OR
    NOT isfinite(u_max_duration) OR NOT isfinite(u_min_duration) OR NOT isfinite(u_avg_duration) OR
    NOT isfinite(u_max_days) OR NOT isfinite(u_min_days) OR NOT isfinite(u_avg_days) OR
    NOT isfinite(e_max_gap) OR NOT isfinite(e_min_gap) OR NOT isfinite(e_avg_gap) OR
    NOT isfinite(e_min_daily) OR NOT isfinite(e_max_daily) OR NOT isfinite(e_avg_daily) OR
    NOT isfinite(e_duration) OR NOT isfinite(e_n_activities) OR NOT isfinite(e_n_days) OR
    NOT isfinite(e_morning_share) OR NOT isfinite(e_evening_share) OR
    NOT isfinite(e_night_share) OR NOT isfinite(e_chapter_coverage) OR
    NOT isfinite(e_problem_coverage) OR NOT isfinite(e_video_coverage) OR NOT isfinite(e_n_wiki) OR
    NOT isfinite(e_n_discussion) OR NOT isfinite(e_n_weekday) OR NOT isfinite(e_n_weekend) OR
    NOT isfinite(e_start_lag) OR NOT isfinite(e_max_streak) OR NOT isfinite(e_activity_ratio) OR
    NOT isfinite(e_avg_day_seconds) OR NOT isfinite(e_max_day_seconds) OR
    NOT isfinite(e_min_day_seconds) OR NOT isfinite(e_end_lag)
              THEN 'non_finite_value'
              WHEN
    c_n_modules < 0 OR c_n_chapters < 0 OR c_n_problems < 0 OR c_n_videos < 0 OR
    c_n_discussions < 0 OR c_n_peergradings < 0 OR c_n_users < 0 OR c_n_activities < 0 OR
    c_chapter_coverage < 0 OR c_n_dropouts < 0 OR c_max_duration < 0 OR c_avg_duration < 0 OR
    c_min_days < 0 OR c_avg_days < 0 OR u_n_courses < 0 OR u_min_daily < 0 OR u_max_daily < 0 OR
    u_avg_daily < 0 OR u_max_duration < 0 OR u_min_duration < 0 OR u_avg_duration < 0 OR
    u_max_days < 0 OR u_min_days < 0 OR u_avg_days < 0 OR e_max_gap < 0 OR e_min_gap < 0 OR
    e_avg_gap < 0 OR e_min_daily < 0 OR e_max_daily < 0 OR e_avg_daily < 0 OR e_duration < 0 OR
    e_n_activities < 0 OR e_n_days < 0 OR e_morning_share < 0 OR e_evening_share < 0 OR
    e_night_share < 0 OR e_chapter_coverage < 0 OR e_problem_coverage < 0 OR
    e_video_coverage < 0 OR e_n_wiki < 0 OR e_n_discussion < 0 OR e_n_weekday < 0 OR
    e_n_weekend < 0 OR e_start_lag < 0 OR e_max_streak < 0 OR e_activity_ratio < 0 OR
    e_avg_day_seconds < 0 OR e_max_day_seconds < 0 OR e_min_day_seconds < 0 OR e_end_lag < 0
              THEN 'negative_value'
              WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
         END AS reason
  FROM features_labeled
)
SELECT enrollment_id, count(*) AS n_copies, min(reason) IS NULL AS valid, min(reason) AS reason
FROM checked
GROUP BY enrollment_id
