"""Column layout of the 50-feature enrollment table.

The feature table has ``enrollment_id``, ``label`` (1.0 = dropped out) and
then 50 double columns in a fixed order: 14 course features, 10 user
features and 26 enrollment features.  Positions (0..49) follow this order.
"""

from __future__ import annotations

ID = "enrollment_id"
LABEL = "label"

# Course-level features, in table order.
COURSE_FEATURES = [
    "c_n_modules", "c_n_chapters", "c_n_problems", "c_n_videos", "c_n_discussions",
    "c_n_peergradings", "c_n_users", "c_n_activities", "c_chapter_coverage",
    "c_n_dropouts", "c_max_duration", "c_avg_duration", "c_min_days", "c_avg_days",
]

# User-level features, in table order.
USER_FEATURES = [
    "u_n_courses", "u_min_daily", "u_max_daily", "u_avg_daily", "u_max_duration",
    "u_min_duration", "u_avg_duration", "u_max_days", "u_min_days", "u_avg_days",
]

# Enrollment-level features, in table order.
ENROLLMENT_FEATURES = [
    "e_max_gap", "e_min_gap", "e_avg_gap", "e_min_daily", "e_max_daily", "e_avg_daily",
    "e_duration", "e_n_activities", "e_n_days", "e_morning_share", "e_evening_share",
    "e_night_share", "e_chapter_coverage", "e_problem_coverage", "e_video_coverage",
    "e_n_wiki", "e_n_discussion", "e_n_weekday", "e_n_weekend", "e_start_lag",
    "e_max_streak", "e_activity_ratio", "e_avg_day_seconds", "e_max_day_seconds",
    "e_min_day_seconds", "e_end_lag",
]

FEATURES = COURSE_FEATURES + USER_FEATURES + ENROLLMENT_FEATURES
POSITION = {name: i for i, name in enumerate(FEATURES)}

# Names of the event kinds a clean activity log may contain.
KNOWN_EVENTS = ["access", "problem", "video", "page_close", "navigate", "discussion", "wiki"]

# Module categories that carry their own counts and coverages.
MODULE_CATEGORIES = ["chapter", "problem", "video", "discussion", "peergrading", "other"]


def labeled_columns() -> list[str]:
    return [ID, LABEL, *FEATURES]


def unlabeled_columns() -> list[str]:
    return [ID, *FEATURES]
