"""Tests that the CLI passes options to the correct jobs and reports missing inputs."""

import json
from itertools import batched
from unittest.mock import create_autospec

import pytest

from tests.awkward_tables import record
from tests.support import (
    day,
    line,
    stump,
    make_daily_sales,
    tuples,
    write_export,
    write_inputs,
    write_parquet,
)
from tillcast import cli
from tillcast.schemas import TREE
from tillcast.streaming.running import TriggerConfig


def test_daily_workflow_end_to_end(spark, tmp_path, capsys):
    landing = write_export(
        tmp_path / "landing", "sheet1", "all.csv", make_daily_sales(30)
    )
    model = write_parquet(tmp_path / "model", TREE, [(0, stump(0, 3.0, 10.0, 50.0))])
    (tmp_path / "request.json").write_text(json.dumps([record()]))
    base = tmp_path / "base"
    log = base / "monitoring" / "prediction_log"
    for command in (
        f"ingest --landing {landing} --bronze {base}/bronze",
        f"nightly --base {base} --model {model} --run-at 2013-01-01T02:00",
        f"score --requests {tmp_path}/request.json --json-files --model {model} --log {log} --quarantine {base}/bad",
        f"monitor --log {log} --actuals {base}/monitoring/actuals",
        f"recent --log {log} -n 1",
    ):
        assert cli.main(command.split()) == 0
    cells = [
        row.replace(" ", "").split("|")[1:-1]
        for row in capsys.readouterr().out.splitlines()
        if "|" in row
    ]
    response, summary, recent = (
        dict(zip(*table, strict=True)) for table in batched(cells, 2)
    )
    assert (response["event_date"], response["prediction"]) == ("2010-02-10", "10.0")
    assert (summary["total_predictions"], summary["n_compared"]) == ("3", "2")
    assert (recent["event_date"], recent["prediction"]) == ("2010-02-10", "10.0")


def test_query_saves_result_without_overwriting_existing_table(spark, tmp_path):
    data_dir = write_inputs(tmp_path, invoice_sheet1=[line(), line()])
    command = (
        f"query daily_revenue --data {data_dir} --save-to {tmp_path}/saved".split()
    )
    assert cli.main(command) == 0
    assert tuples(spark.read.parquet(f"{tmp_path}/saved")) == [(day(0), 6.0)]
    assert cli.main(command) == 1


@pytest.mark.parametrize(
    "command",
    [
        "monitor --log {0}",
        "silver --bronze {0} --silver {0}",
        "backtest --base {0}",
        "merge-feed --feed {0} --silver {0}",
    ],
)
def test_missing_input_returns_exit_code_one(spark, tmp_path, caplog, command):
    assert cli.main(command.format(tmp_path / "absent").split()) == 1
    assert str(tmp_path / "absent") in caplog.text


@pytest.mark.parametrize(
    ("command", "owner", "job", "arguments"),
    [
        (
            "import-sheets --bronze B one=P",
            cli.ingest,
            "import_sheets",
            ({"one": "P"}, "B"),
        ),
        ("bootstrap --base B --landing L", cli.bootstrap, "bootstrap", ("L", "B")),
        (
            "analyse --base B --bronze R",
            cli.analysis,
            "analyse_sales",
            ("B", "R", False),
        ),
        (
            "train --base B --keep-silver",
            cli,
            "train_models",
            ("B", None, cli.ALL_CANDIDATES, "shop_revenue", True),
        ),
        (
            "release N --base B",
            cli.release,
            "release_best_run",
            ("B", "N", "Random Forest", "shop_revenue"),
        ),
        (
            "score-products --base B --model M",
            cli.nightly,
            "score_products",
            ("B", None, "M", None),
        ),
        ("load-log --log L --out O", cli.monitoring, "load_log", ("L", "O")),
        (
            "stream-ingest --landing L --bronze B --files-per-batch 5",
            cli,
            "start_ingest",
            ("L", "B", TriggerConfig(5)),
        ),
        (
            "stream-monitor --log L --out O --interval I",
            cli,
            "start_monitoring",
            ("L", None, "O", TriggerConfig(None, "I")),
        ),
        (
            "stream-match --log L --actuals A --out O",
            cli,
            "start_matching",
            ("L", "A", "O", TriggerConfig()),
        ),
        ("adopt --base B --model M", cli, "adopt_model", ("B", "M")),
        ("refresh N --base B", cli, "refresh_model", ("B", "N", None)),
        (
            "stream-revenue --feed F --out O",
            cli.revenue,
            "start_daily_revenue",
            ("F", "O", TriggerConfig()),
        ),
        (
            "stream-close --feed F --out O",
            cli.revenue,
            "start_daily_close",
            ("F", "O", TriggerConfig(), cli.revenue.ALLOWED_LATENESS),
        ),
        (
            "stream-features --bronze B --feed F --model M --out O",
            cli.revenue,
            "start_features",
            ("B", "F", "M", "O", TriggerConfig()),
        ),
        (
            "stream-score --requests R --model M --log L --quarantine Q --checkpoint C",
            cli,
            "start_scoring",
            ("R", "M", "L", "Q", "C", TriggerConfig(), False),
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_options_are_passed_to_job(spark, monkeypatch, command, owner, job, arguments):
    mock_job = create_autospec(getattr(owner, job))
    monkeypatch.setattr(owner, job, mock_job)
    assert cli.main(command.split()) == 0
    mock_job.assert_called_once_with(spark, *arguments)
