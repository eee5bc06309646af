"""Tests for single-day scoring and multi-day forecasting with a forest stored as a table of trees."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_daily_series,
    day,
    run_sql,
    stump,
    tuples,
    write_parquet,
)
from tillcast.models.forest import forest_from_table
from tillcast.models.recursive import forecast_ahead
from tillcast.models.store import load_model, save_model
from tillcast.queries import features_sql, forecasting
from tillcast.schemas import DAILY_REVENUE, FEATURES, TREE, TREE_NODE, to_ddl
from tillcast.sources.inputs import get_input_path
from tillcast.sources.tables import create_local_df

TREES = [
    (7, stump(0, 3.0, 10.0, 40.0)),
    (-2, stump(5, 8.0, 2.0, 20.0)),
    (90, [(-1, 0.0, -1, -1, 3.0)]),
]


@pytest.fixture
def trees(spark):
    return create_local_df(spark, TREE, TREES)


@pytest.mark.parametrize("limit", [7, 4, 2])
def test_batch_and_stream_scoring_use_inclusive_left_split_for_any_shard_count(
    spark, trees, tmp_path, limit
):
    forest = forest_from_table(trees, max_broadcast_nodes=limit)
    rows = [(lag, *[1] * 11) for lag in (3.0, 3.0, 3.000001, None)]
    scored_df = forest.transform(create_local_df(spark, FEATURES, rows))
    assert scored_df.columns == [*FEATURES, "prediction"]
    assert_same_rows(
        scored_df.select("lag_1", "prediction"),
        [(3.0, 5.0), (3.0, 5.0), (3.000001, 15.0), (None, None)],
    )

    write_parquet(tmp_path / "in" / "rows.parquet", FEATURES, rows)
    writer = forest.transform(
        spark.readStream.schema(to_ddl(FEATURES)).parquet(str(tmp_path / "in"))
    ).writeStream
    writer.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), scored_df)


def test_only_single_tree_shards_exceed_broadcast_limit(spark, trees, tmp_path):
    for limit, expected in {4: [[3], [3, 1]], 2: [[3], [3], [1]]}.items():
        sharded_forest = forest_from_table(trees, max_broadcast_nodes=limit)
        assert [
            shard.value.value_lengths().to_pylist() for shard in sharded_forest.shards
        ] == expected
    save_model(spark, sharded_forest, str(tmp_path), "Random Forest")
    assert load_model(spark, str(tmp_path)).trees.count() == 3


@pytest.mark.parametrize("limit", [7, 2])
def test_explain_attributes_contributions_to_split_features(spark, trees, limit):
    features_df = create_local_df(
        spark, FEATURES, [(9.0, *[1] * 11), (None, *[1] * 11)]
    )
    contributions_df = (
        forest_from_table(trees, max_broadcast_nodes=limit)
        .explain(features_df)
        .drop(*FEATURES)
    )
    assert_same_rows(
        contributions_df,
        [(15.0, 1.0, 40 / 3, *[0.0] * 4, 2 / 3, *[0.0] * 6), (None,) * 14],
    )


def test_missing_or_empty_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="no trees"):
        forest_from_table(create_local_df(spark, TREE))


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_recursive_forecasts_match_brute_force_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    forest = pq.read_table(get_input_path(data_dir, "production_forest"))[
        "nodes"
    ].to_pylist()
    products = brute_force.group_series_by(
        "stock_code", run_sql(features_sql.PRODUCT_REVENUE, data_dir).to_pylist()
    )
    expected = [
        (stock_code, *step)
        for stock_code, series in products.items()
        if len(series) >= 28
        for step in brute_force.forecast_ahead(
            forest, brute_force.column(series), series[-1]["event_date"], 14
        )
    ]
    assert_same_rows(forecasting.recursive_forecast(spark, data_dir), expected)

    series = sorted(tuples(run_sql(features_sql.DAILY_REVENUE, data_dir)))
    expected = (
        brute_force.forecast_ahead(
            forest, [target for _, target in series], series[-1][0], 14
        )
        if series
        else []
    )
    assert_same_rows(forecasting.shop_recursive_forecast(spark, data_dir), expected)


def test_forecast_ahead_accepts_any_model_with_transform(spark, trees):
    values = [float(value % 5) for value in range(33)]
    series_df = create_local_df(
        spark,
        {"series": "int"} | DAILY_REVENUE,
        make_daily_series(values, 1) + make_daily_series(values[:27], 2),
    )
    forest = [
        [dict(zip(TREE_NODE, node, strict=True)) for node in nodes]
        for _, nodes in TREES
    ]
    expected = [
        (1, *step) for step in brute_force.forecast_ahead(forest, values, day(32), 4)
    ]
    sharded_forest = forest_from_table(trees, max_broadcast_nodes=4)
    for model in (sharded_forest, SimpleNamespace(transform=sharded_forest.transform)):
        assert_same_rows(
            forecast_ahead(series_df, model, ["series"], horizon=4), expected
        )
