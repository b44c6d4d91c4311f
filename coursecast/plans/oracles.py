"""Reference SQL for the queries whose result SQL can state exactly.

Each query's SQL is the shared definitions it builds on (valid feature rows,
the clean activity log and its roll-ups, or the validated events) followed by
its own final statement, all kept as ``.sql`` files in ``plans/sql``.  The
SQL is written for DuckDB over the Parquet tables registered as views under
their table names, and serves as an independent statement of each result.
"""

from __future__ import annotations

from importlib import resources

VALID_ROWS = "valid_rows"
CLEAN_LOG = "clean_log"
VALID_EVENTS = "valid_events"
HOLDOUT_MODELS = "holdout_models"

# query name -> shared definitions it needs (None: a standalone statement)
ORACLES = {
    "validate_feature_rows": None,
    "labeled_vectors": VALID_ROWS,
    "matrix_shape": VALID_ROWS,
    "holdout_split": VALID_ROWS,
    "stratified_folds": VALID_ROWS,
    "random_folds": VALID_ROWS,
    "chi2_scores": VALID_ROWS,
    "select_k_best": VALID_ROWS,
    "index_labels": VALID_ROWS,
    "index_categorical_features": VALID_ROWS,
    "standardize": VALID_ROWS,
    "class_feature_means": VALID_ROWS,
    "feature_drift": VALID_ROWS,
    "feature_correlations": VALID_ROWS,
    "activity_daily_rollup": CLEAN_LOG,
    "enrollment_features": CLEAN_LOG,
    "course_features": CLEAN_LOG,
    "user_features": CLEAN_LOG,
    "feature_matrix": CLEAN_LOG,
    "unlabeled_feature_matrix": CLEAN_LOG,
    "course_dropout_summary": CLEAN_LOG,
    "course_retention_curve": CLEAN_LOG,
    "learning_sessions": CLEAN_LOG,
    "module_exit_points": CLEAN_LOG,
    "ingest_activity": VALID_EVENTS,
    "event_mix_by_course": VALID_EVENTS,
    "daily_active_users": VALID_EVENTS,
    "top_modules_by_course": VALID_EVENTS,
    "late_arrival_report": None,
    "gaussian_nb": HOLDOUT_MODELS,
    "nb_holdout_report": HOLDOUT_MODELS,
    "knn_classify": HOLDOUT_MODELS,
    "refresh_feature_table": CLEAN_LOG,
}

# queries whose result is stated by another query's statement
SAME_AS = {"refresh_feature_table": "feature_matrix"}

# shared definitions made of several files: valid rows, the 20 selected
# features, the 70/30 split and the naive Bayes model fitted on it
SHARED_PARTS = {HOLDOUT_MODELS: ["valid_rows", "selected_features"]}


def sql_text(name: str) -> str:
    return resources.files("coursecast.plans").joinpath("sql", f"{name}.sql").read_text()


def compose(shared: str | None, statement: str) -> str:
    """Prefix a statement with shared ``name AS (...)`` definitions."""
    if shared is None:
        return statement
    body = "\n".join(line for line in statement.splitlines() if not line.lstrip().startswith("--"))
    body = body.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {shared},\n{body[4:]}"
    return f"WITH {shared}\n{body}"


def shared_text(shared: str) -> str:
    return ",\n".join(sql_text(part).rstrip() for part in SHARED_PARTS.get(shared, [shared]))


def oracle_sql(name: str) -> str:
    shared = ORACLES[name]
    return compose(shared_text(shared) if shared else None, sql_text(SAME_AS.get(name, name)))


def oracle_queries() -> dict[str, str]:
    return {name: oracle_sql(name) for name in ORACLES}
