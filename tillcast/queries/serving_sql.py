"""DuckDB reference SQL for the serving queries."""

from tillcast.queries.evaluation_sql import error_metrics
from tillcast.queries.features_sql import DRIFT_STATISTICS
from tillcast.queries.forecasting_sql import DAILY_PREDICTIONS, build_scoring_sql
from tillcast.queries.monitoring_sql import build_json_number_sql, build_strict_date_sql
from tillcast.schemas import FEATURES

_RECORDS = f"""
WITH lists AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'ARRAY' THEN json_extract(payload, '$[*]') END AS items
    FROM score_requests
), elements AS (
    SELECT request_id, received_at, generate_subscripts(items, 1)::INTEGER AS record_no, unnest(items) AS item
    FROM lists
)
SELECT request_id, record_no, received_at, {build_strict_date_sql("(item ->> 'event_date')")} AS event_date,
    {", ".join(f"{build_json_number_sql('item', name)} AS {name}" for name in FEATURES)},
    {" AND ".join(f"{name} IS NOT NULL" for name in ("event_date", *FEATURES))} AS is_sound
FROM elements
"""
_ACCEPTED_RECORDS = f"SELECT * FROM ({_RECORDS}) QUALIFY bool_and(is_sound) OVER (PARTITION BY request_id)"

REQUEST_OUTCOMES = f"""
SELECT request_id,
    CASE WHEN record_count IS NULL THEN 'bad_payload' WHEN bad_records = 0 THEN 'ok' ELSE 'bad_record' END AS outcome,
    record_count, bad_records
FROM score_requests LEFT JOIN (
    SELECT request_id, count(*)::INTEGER AS record_count, (count(*) FILTER (NOT is_sound))::INTEGER AS bad_records
    FROM ({_RECORDS}) GROUP BY 1
) USING (request_id)
"""

WEEKLY_REQUEST_DRIFT = f"""
SELECT date_trunc('week', received_at)::DATE AS week_start, count(*) AS record_count, {DRIFT_STATISTICS}
FROM ({_ACCEPTED_RECORDS}) GROUP BY 1
"""

LOGGED_RESPONSES = f"""
SELECT request_id, record_no, received_at AS logged_at, event_date, prediction FROM ({build_scoring_sql(_ACCEPTED_RECORDS)})
"""
RESPONSES = f"SELECT * EXCLUDE (logged_at) FROM ({LOGGED_RESPONSES})"

SERVICE_SUMMARY = f"""
WITH nightly AS ({DAILY_PREDICTIONS}), entries AS (
    SELECT 'batch' AS source, event_date, prediction FROM nightly
    UNION ALL SELECT 'request', event_date, prediction FROM ({RESPONSES})
)
SELECT origin, count(prediction) AS total_predictions, avg(prediction) AS mean_prediction,
    count(actual) AS n_compared, {error_metrics()}
FROM (VALUES ('batch', 'batch'), ('request', 'request'), ('all', 'batch'), ('all', 'request')) AS parts(origin, source)
LEFT JOIN entries USING (source)
LEFT JOIN (SELECT event_date, target AS actual FROM nightly) USING (event_date)
GROUP BY origin
"""

SERVICE_LOG = f"""
WITH entries AS (
    SELECT row_number() OVER (ORDER BY request_id NULLS FIRST, record_no, event_date) AS log_position,
        logged_at, event_date, prediction
    FROM (
        SELECT TIMESTAMP '2013-01-01 02:00:00' AS logged_at, event_date, prediction FROM ({DAILY_PREDICTIONS})
        UNION ALL BY NAME FROM ({LOGGED_RESPONSES})
    )
)
SELECT *, log_position > count(*) OVER () - 50 AS is_recent,
    row_number() OVER (PARTITION BY event_date ORDER BY logged_at DESC, log_position DESC) = 1 AS is_current
FROM entries
"""

_FEATURE_EFFECT_EXPRS = [
    f"coalesce(sum(credit) FILTER (credited = {index}), 0) / count(DISTINCT tree_id) AS effect_{name}"
    for index, name in enumerate(FEATURES)
]
FEATURE_EFFECTS = f"""
WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, [{", ".join(FEATURES)}]::DOUBLE[] AS x FROM ({_ACCEPTED_RECORDS})),
tree_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
    FROM production_forest
), starts AS (
    SELECT x, unnest((SELECT list(tree_id) FROM production_forest)) AS tree_id FROM (SELECT DISTINCT x FROM inputs)
), walk AS (
    SELECT x, tree_nodes.*, -1 AS credited, prediction AS credit
    FROM starts JOIN tree_nodes USING (tree_id) WHERE node_no = 0
    UNION ALL
    SELECT x, child.*, walk.feature_index, child.prediction - walk.prediction
    FROM walk JOIN tree_nodes AS child ON child.tree_id = walk.tree_id
        AND child.node_no = if(x[walk.feature_index + 1] <= walk.threshold, walk.left_child, walk.right_child)
    WHERE walk.feature_index >= 0
), effects AS (
    SELECT x, avg(prediction) FILTER (feature_index = -1) AS prediction,
        avg(credit) FILTER (credited = -1) AS base_value, {", ".join(_FEATURE_EFFECT_EXPRS)}
    FROM walk GROUP BY x
)
SELECT request_id, record_no, event_date, effects.* EXCLUDE (x) FROM inputs JOIN effects USING (x)
"""
