"""DuckDB reference SQL for the forecasting queries that use the production model."""

from tillcast.queries.cleaning_sql import NORMALIZED_SHEETS
from tillcast.queries.features_sql import (
    PRODUCT_FEATURES,
    SERVING_FEATURES,
    TRAINING_FEATURES,
    features,
    series,
)
from tillcast.schemas import FEATURES


def build_scoring_sql(features_sql: str) -> str:
    """Build SQL that adds the production forest's prediction to rows containing the twelve features."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (SELECT *, [{", ".join(FEATURES)}]::DOUBLE[] AS x FROM ({features_sql})),
    tree_nodes AS MATERIALIZED (
        SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
        FROM production_forest
    ), walk(x, tree_id, node_no) AS (
        SELECT x, unnest((SELECT list(tree_id) FROM production_forest)), 0 FROM (SELECT DISTINCT x FROM inputs)
        UNION ALL
        SELECT x, tree_id, CASE WHEN x[feature_index + 1] <= threshold THEN left_child ELSE right_child END
        FROM walk JOIN tree_nodes USING (tree_id, node_no) WHERE feature_index >= 0
    ), means AS (
        SELECT x, avg(prediction) AS prediction
        FROM walk JOIN tree_nodes USING (tree_id, node_no) WHERE feature_index = -1 GROUP BY x
    )
    SELECT * EXCLUDE (x) FROM inputs JOIN means USING (x)
    """


DAILY_PREDICTIONS = f"SELECT event_date, target, prediction FROM ({build_scoring_sql(SERVING_FEATURES)})"
PRODUCT_PREDICTIONS = f"SELECT stock_code, event_date, target, prediction FROM ({build_scoring_sql(PRODUCT_FEATURES)})"

_SALES_PER_RUN = f"""
WITH lines AS (SELECT *, invoice_date::DATE AS event_date FROM ({NORMALIZED_SHEETS}) WHERE invoice_date IS NOT NULL),
runs AS (SELECT DISTINCT event_date AS run_date FROM lines ORDER BY 1 DESC LIMIT 3)
SELECT run_date, event_date, abs(quantity::DOUBLE) * CASE WHEN price = 0
    THEN min(nullif(abs(price), 0)) OVER (PARTITION BY run_date) ELSE abs(price) END AS amount
FROM runs JOIN lines ON event_date <= run_date QUALIFY amount IS NOT NULL
"""
PREDICTIONS_PER_RUN_DATE = f"""
SELECT run_date, event_date, target, prediction
FROM ({build_scoring_sql(features(series(_SALES_PER_RUN, "run_date"), 6, 27, "run_date"))})
"""

TRAINING_SERVING_SKEW = f"""
SELECT event_date, s.lag_1 AS serving_lag_1, t.lag_1 AS training_lag_1,
    s.rolling_mean_7 AS serving_rolling_mean_7, t.rolling_mean_7 AS training_rolling_mean_7,
    s.rolling_std_7 AS serving_rolling_std_7, t.rolling_std_7 AS training_rolling_std_7,
    s.rolling_mean_28 AS serving_rolling_mean_28, t.rolling_mean_28 AS training_rolling_mean_28,
    s.prediction AS serving_prediction, t.prediction AS training_prediction
FROM ({build_scoring_sql(SERVING_FEATURES)}) AS s JOIN ({build_scoring_sql(TRAINING_FEATURES)}) AS t USING (event_date)
"""
