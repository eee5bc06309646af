"""Tests for the model registry, model releases and end-to-end bootstrap."""

from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from tests.awkward_tables import registry_events
from tests.brute_force import replay_registry
from tests.support import (
    FIRST_SALE,
    SMALL_FORESTS,
    assert_same_rows,
    settings,
    stopped_at,
    stump,
    make_daily_sales,
    tuples,
    write_export,
    write_inputs,
)
from tillcast.models.candidates import FOREST
from tillcast.models.forest import forest_from_table
from tillcast.models.store import load_model, save_model
from tillcast.operators.registry import get_version_stages
from tillcast.plans import bootstrap, refresh, release
from tillcast.plans.silver import refresh_silver
from tillcast.plans.training import EXPERIMENT
from tillcast.queries.common import production_forest
from tillcast.schemas import FEED_MESSAGE, REGISTRY_EVENT, RUN, TREE
from tillcast.sources import files
from tillcast.sources.layout import Layout
from tillcast.sources.tables import create_local_df
from tillcast.sources.tracking import ModelRegistry, get_run_table


def log_run(spark, layout: Layout, run_id: str, rmse: float) -> None:
    """Log a run and save its model, using the RMSE as the split threshold so tests can identify the model."""
    model = forest_from_table(
        create_local_df(spark, TREE, [(0, stump(0, rmse, 0.0, 1.0))])
    )
    save_model(spark, model, layout.model(run_id), FOREST)
    run = (
        run_id,
        EXPERIMENT,
        FOREST,
        datetime(2013, 1, 1),
        {},
        {"RMSE": rmse},
        {"model_path": layout.model(run_id)},
    )
    get_run_table(spark, layout).append(create_local_df(spark, RUN, [run]))


def read_production_rmse(spark, layout: Layout) -> float:
    return load_model(spark, layout.production_model).trees.first()["nodes"][0][
        "threshold"
    ]


def stages(spark, layout: Layout) -> list[tuple]:
    versions_df = get_version_stages(ModelRegistry(spark, layout.registry).events())
    return sorted(tuples(versions_df.select("version_no", "stage", "run_id")))


def test_version_stages_match_replay_of_random_event_histories(spark):
    events = [
        (event_id, f"{name} {seed}", *rest)
        for seed in range(40)
        for event_id, name, *rest in registry_events(Random(seed), 20 + 5 * seed)
    ]
    # Skewed key: one model has a third of all events across three timestamps, and some ranges have no archive event.
    events += [
        (
            i,
            "shop 1 burst",
            i,
            "Production",
            i in (300, 2100),
            None,
            datetime(2013, 1, 1, i // 900),
        )
        for i in range(len(events) // 2)
    ]
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert_same_rows(
            get_version_stages(create_local_df(spark, REGISTRY_EVENT, events)),
            replay_registry(events),
        )


def test_retried_promotion_appends_after_history_without_duplicates(spark, tmp_path):
    history = [(5, "shop", 3, "Production", None, "old", datetime(2999, 1, 1))]
    runs = [
        (name, name, FOREST, datetime(2013, 1, 1), None, {"RMSE": 1.0}, None)
        for name in ("shop", "branch")
    ]
    registry = ModelRegistry(spark, str(tmp_path))
    registry.record("history", create_local_df(spark, REGISTRY_EVENT, history))
    with stopped_at(files, "write_text"):
        release.promote_best_runs(create_local_df(spark, RUN, runs), registry, "007")
    release.promote_best_runs(create_local_df(spark, RUN, runs), registry, "007")

    events = tuples(registry.events().drop("release"))
    assert (
        sorted(events)[0] == history[0]
        and len({event[0] for event in events}) == len(events) == 5
    )
    assert_same_rows(
        [version[:3] for version in replay_registry(events)],
        [
            ("shop", 3, "Archived"),
            ("shop", 4, "Production"),
            ("branch", 1, "Production"),
        ],
    )


def test_production_model_matches_registry_after_failures_and_reruns(spark, tmp_path):
    layout = Layout(str(tmp_path))
    assert release.release_best_run(spark, layout.base, "monday") is None

    log_run(spark, layout, "fair", 5.0)
    with stopped_at(release, "save_model"):
        release.release_best_run(spark, layout.base, "monday")
    log_run(spark, layout, "good", 2.0)
    assert release.release_best_run(spark, layout.base, "monday") == (
        EXPERIMENT,
        1,
        "fair",
    )
    assert read_production_rmse(spark, layout) == 5.0

    with stopped_at(files, "write_json"):
        release.release_best_run(spark, layout.base, "tuesday")
    assert read_production_rmse(spark, layout) == 5.0
    release.release_best_run(spark, layout.base, "tuesday")
    release.release_best_run(spark, layout.base, "monday")
    assert stages(spark, layout) == [(1, "Archived", "fair"), (2, "Production", "good")]
    assert read_production_rmse(spark, layout) == 2.0


@pytest.mark.parametrize("remains", ["", '{"slot": "b", "vers'])
def test_truncated_pointer_falls_back_to_previous_model_until_rerun(
    spark, tmp_path, remains
):
    """The truncated pointer file contents are synthetic."""
    layout = Layout(str(tmp_path))
    for rmse in (5.0, 2.0):
        log_run(spark, layout, "production", rmse)
    Path(layout.production_model, "metadata-b.json").write_text(remains)
    assert read_production_rmse(spark, layout) == 5.0
    log_run(spark, layout, "production", 2.0)
    assert read_production_rmse(spark, layout) == 2.0


@pytest.mark.parametrize("new_is_better", [True, False], ids=["better", "only as good"])
def test_retried_refresh_registers_one_version_and_serves_better_model(
    spark, tmp_path, new_is_better
):
    """Daily revenue is always 0, which the new forest predicts exactly."""
    lines = make_daily_sales(68, quantity=0)
    old_prediction = float(new_is_better)
    forest = [(0, stump(0, 1, old_prediction, old_prediction))]
    data_dir = write_inputs(
        tmp_path / "data", invoice_sheet1=lines[:20], production_forest=forest
    )
    feed_df = create_local_df(
        spark, FEED_MESSAGE, [(i, FIRST_SALE, *row) for i, row in enumerate(lines[20:])]
    )
    layout = Layout(str(tmp_path / "base"))
    refresh_silver(spark, data_dir, layout.silver, with_customers=False)
    refresh.adopt_model(spark, layout.base, production_forest(data_dir))
    with stopped_at(refresh, "materialize"):
        refresh.refresh_model(spark, layout.base, "spring", feed_df, SMALL_FORESTS[1:])
    result_df = refresh.refresh_model(
        spark, layout.base, "spring", feed_df, SMALL_FORESTS[1:]
    )

    assert_same_rows(
        result_df.drop("event_date"),
        [(0.0, old_prediction, 0.0, 1 + new_is_better, 0.0)] * 6,
    )
    old_stage, new_stage = (
        ("Archived", "Production") if new_is_better else ("Production", "None")
    )
    assert stages(spark, layout) == [
        (1, old_stage, None),
        (2, new_stage, "refresh-spring"),
    ]


def test_resumed_bootstrap_matches_uninterrupted_run(spark, tmp_path):
    landing_dir = write_export(
        tmp_path / "landing", "sheet1", "all.csv", make_daily_sales(70)
    )

    def run_bootstrap(base: str, day: int):
        return bootstrap.bootstrap(
            spark,
            landing_dir,
            str(tmp_path / base),
            datetime(2013, 1, day),
            SMALL_FORESTS,
        )

    with stopped_at(bootstrap, "record_runs"):
        run_bootstrap("resumed", day=1)
    with stopped_at(release, "save_model"):
        run_bootstrap("resumed", day=2)
    resumed_rows = tuples(run_bootstrap("resumed", day=3))

    assert len(resumed_rows) == 42
    assert_same_rows(resumed_rows, run_bootstrap("undisturbed", day=1))
    layout = Layout(str(tmp_path / "resumed"))
    assert [stage for _, stage, _ in stages(spark, layout)] == ["Production"]
    assert [path.name for path in (tmp_path / "resumed" / "predictions").iterdir()] == [
        "run_date=2013-01-01"
    ]
