"""Column names and Spark types of the tables that the library reads and writes."""

from collections.abc import Mapping

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def to_struct_ddl(columns: Columns) -> str:
    """Format the columns as a DDL struct type."""
    return f"struct<{to_ddl(columns)}>"


RAW_LINE = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "price": "double",
    "customer_id": "double",
    "country": "string",
}
CLEAN_LINE = RAW_LINE | {"stock_code": "int", "customer_id": "bigint"}
FEED_MESSAGE = {"message_id": "bigint", "received_at": "timestamp_ntz"} | RAW_LINE
EXPORT_LINE = {
    "file_name": "string",
    "sheet": "string",
    "line_no": "bigint",
    "csv_text": "string",
}

# Model input features. Their order defines the feature_index used by saved trees.
FEATURES = {
    "lag_1": "double",
    "lag_7": "double",
    "lag_14": "double",
    "lag_28": "double",
    "rolling_mean_7": "double",
    "rolling_std_7": "double",
    "rolling_mean_28": "double",
    "day_of_week": "int",
    "week_of_year": "int",
    "month": "int",
    "quarter": "int",
    "is_weekend": "int",
}
DAILY_REVENUE = {"event_date": "date", "target": "double"}
FEATURE_ROW = DAILY_REVENUE | FEATURES
PREDICTION = DAILY_REVENUE | {"prediction": "double"}
EXPLANATION = dict.fromkeys(
    ["prediction", "base_value", *(f"effect_{name}" for name in FEATURES)], "double"
)
ACTUAL = {"event_date": "date", "actual": "double"}

SCORE_REQUEST = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "payload": "string",
}
REQUEST_RECORD = {"event_date": "string"} | dict.fromkeys(FEATURES, "double")

LOG_LINE = {"entry_no": "bigint", "json_text": "string"}
LOG_ENTRY = {
    "entry_no": "bigint",
    "logged_at": "timestamp_ntz",
    "event_date": "date",
    "prediction": "double",
}
LOG_DOCUMENT = {
    "timestamp": "string",
    "event_date": "string",
    "prediction": "double",
    "origin": "string",
    "request_id": "bigint",
    "record_no": "int",
}

TREE_NODE = {
    "feature_index": "int",
    "threshold": "double",
    "left_child": "int",
    "right_child": "int",
    "prediction": "double",
}
TREE = {"tree_id": "bigint", "nodes": f"array<{to_struct_ddl(TREE_NODE)}>"}

HOLDOUT_FORECAST = {
    "session_id": "bigint",
    "model_name": "string",
    "phase": "string",
    "candidate": "int",
    "event_date": "date",
    "actual": "double",
    "prediction": "double",
}
RUN = {
    "run_id": "string",
    "experiment": "string",
    "model_name": "string",
    "logged_at": "timestamp_ntz",
    "params": "map<string,string>",
    "metrics": "map<string,double>",
    "tags": "map<string,string>",
}
REGISTRY_EVENT = {
    "event_id": "bigint",
    "registered_name": "string",
    "version_no": "bigint",
    "stage": "string",
    "archive_existing": "boolean",
    "run_id": "string",
    "event_at": "timestamp_ntz",
}
