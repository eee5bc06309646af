"""DuckDB reference SQL for the experiment tracking and model registry queries."""

from tillcast.queries.evaluation_sql import TEST_FORECASTS, error_metrics

_RUNS = """
SELECT *, CASE WHEN NOT isnan(metrics['MAE']) THEN metrics['MAE'] END AS mae,
    CASE WHEN NOT isnan(metrics['RMSE']) THEN metrics['RMSE'] END AS rmse,
    CASE WHEN NOT isnan(metrics['MAPE']) THEN metrics['MAPE'] END AS mape_percent
FROM tracking_runs
"""

LOGGED_RUNS = f"""
WITH logged AS (
    SELECT session_id || ':' || model_name AS run_id, 'holdout' AS experiment, model_name, {error_metrics()}
    FROM ({TEST_FORECASTS}) GROUP BY session_id, model_name
)
FROM logged
UNION ALL SELECT run_id, experiment, model_name, mae, rmse, mape_percent FROM ({_RUNS}) ANTI JOIN logged USING (run_id)
"""

BEST_RUNS = f"""
SELECT experiment, run_id, logged_at, mae, rmse, mape_percent, tags['model_path'] AS model_path,
    count(*) OVER (PARTITION BY experiment) AS runs_compared
FROM ({_RUNS}) WHERE model_name = 'Random Forest' AND isfinite(rmse)
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY rmse, logged_at DESC, run_id) = 1
"""

VERSION_STAGES = """
WITH events AS (SELECT *, row_number() OVER (ORDER BY event_at, event_id) AS turn FROM registry_events),
versions AS (
    SELECT registered_name, version_no, arg_max(stage, turn) AS last_stage, max(turn) AS last_turn,
        max(event_at) AS last_at, min(event_at) AS registered_at,
        arg_min(run_id, turn) FILTER (run_id IS NOT NULL) AS run_id
    FROM events GROUP BY 1, 2
), followed AS (
    SELECT *, (
        SELECT min(later.event_at) FROM events AS later
        WHERE later.registered_name = versions.registered_name AND later.turn > versions.last_turn
            AND later.stage = 'Production' AND later.archive_existing AND versions.last_stage = 'Production'
    ) AS archived_at
    FROM versions
)
SELECT registered_name, version_no, CASE WHEN archived_at IS NULL THEN last_stage ELSE 'Archived' END AS stage,
    coalesce(archived_at, last_at) AS stage_set_at, registered_at, run_id
FROM followed
"""

REGISTRY_AFTER_RELEASE = f"""
WITH versions AS ({VERSION_STAGES}), best AS ({BEST_RUNS})
SELECT registered_name, version_no,
    CASE WHEN stage = 'Production' AND registered_name IN (SELECT experiment FROM best) THEN 'Archived' ELSE stage END
        AS stage,
    run_id, false AS is_new
FROM versions
UNION ALL
SELECT experiment, coalesce((SELECT max(version_no) FROM versions WHERE registered_name = experiment), 0) + 1,
    'Production', run_id, true
FROM best
"""
