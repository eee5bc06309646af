"""Small input tables covering many edge cases. All data, including the corrupted text, is synthetic."""

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.support import FIRST_SALE, line, stump
from tillcast.models.candidates import MODEL_NAMES
from tillcast.operators.exports import HEADER
from tillcast.schemas import FEATURES

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_VALUES = {
    "invoice": [None, "", " nan ", "C1001", "c1002", " C1003", "NULL", "C"],
    "stock_code": [
        None,
        "none",
        "SHIP",
        "123",
        "1234567",
        "00042",
        "1a23456",
        " 10001",
        "１０００１",
        "10002B",
        "9\n54321",
    ],
    "description": [
        None,
        "  ",
        "None",
        "?",
        "? ",
        "*?",
        "*",
        "**MUG",
        "*MUG",
        "*nan",
        "\t",
        "\xa0",
        "21494",
        "茶",
    ],
    "quantity": [None, 0, -3, 2**31 - 1, -(2**31)],
    "invoice_date": [
        None,
        datetime(2009, 12, 31, 23, 59, 59, 999999),
        datetime(2011, 1, 1),
        datetime(2012, 1, 1),
    ],
    "price": [None, NAN, 0.0, -0.0, -2.25, 0.25],
    "customer_id": [None, NAN, 0.0, -4.0, 5e9, 1e19],
    "country": [
        None,
        "NaN",
        "albrenia",
        "Albrenia ",
        "\xd6strany",
        "O\u0308strany",
        "\uff21",
        "\U0001f30d",
    ],
}


def record(**overrides) -> dict:
    """Build a valid scoring request record and apply the given field overrides."""
    return {"event_date": "2010-02-10"} | dict.fromkeys(FEATURES, 3) | overrides


def build_edge_case_tables() -> dict[str, list]:
    rng = Random(11)
    lines = [_make_edge_case_line(rng, rng.randrange(75)) for _ in range(900)]
    low_price_lines = [
        line(stock_code="SHIP", price=0.03125, invoice_date=None),
        line(74, price=-0.125),
        line(74, price=0.0),
    ]
    return {
        "invoice_sheet1": lines[:500] + lines[:20] + low_price_lines,
        "invoice_sheet2": lines[450:] + [line(3)] * 300,
        "invoice_feed": _make_feed_messages(rng, lines),
        "export_lines": _make_export_lines(),
        "score_requests": _make_requests(),
        "production_forest": [
            (9, stump(0, 3.0, 10.0, 50.0)),
            (2, stump(7, 4.0, -5.0, 20.0)),
            (40, [(-1, 0.0, -1, -1, 7.0)]),
        ],
        "prediction_log": _make_log_lines(rng),
        "revenue_actuals": [
            (date(2013, 1, day), 0.0 if day == 2 else 90.0 + day) for day in range(1, 7)
        ],
        "holdout_forecasts": _make_holdout_rows(rng),
        "tracking_runs": _make_runs(rng),
        "registry_events": registry_events(rng, 150),
    }


def registry_events(rng: Random, num_events: int) -> list[tuple]:
    """Generate registry events with tied timestamps, out-of-order IDs, repeated promotions and restored versions."""
    return [
        (
            event_id,
            rng.choice(["shop", "shop", "Shop", "branch", "retired"]),
            rng.randrange(1, num_events // 6, 2),
            rng.choice(
                [
                    "None",
                    "Staging",
                    "Production",
                    "Production",
                    "Production",
                    "Archived",
                ]
            ),
            rng.choice([True, False, False, None]),
            rng.choice([None, f"run{event_id}"]),
            datetime(2013, 1, rng.randrange(1, 6), rng.randrange(3)),
        )
        for event_id in rng.sample(range(10 * num_events), num_events)
    ]


def _make_edge_case_line(rng: Random, day: int) -> tuple:
    fields = {
        "invoice": str(rng.randrange(1000, 1080)),
        "stock_code": str(10000 + rng.choice([1, 1, 2, 2, rng.randrange(14)])),
        "quantity": rng.randrange(1, 9),
        "price": rng.choice([0.5, 1.5, 4.0]),
        "customer_id": float(rng.randrange(1, 14)),
        "country": rng.choice(
            ["Albrenia", "Albrenia", "Norvath", f"Land {rng.randrange(6)}"]
        ),
    }
    fields |= {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.12
    }
    return line(day, **fields)


def _make_feed_messages(rng: Random, sheet_lines: list[tuple]) -> list[tuple]:
    lines = [
        _make_edge_case_line(rng, rng.randrange(60, 130)) for _ in range(200)
    ] + sheet_lines[:25]
    lines += lines[:25] + [line(-9), line(100, price=0.015625), line(101, price=0.0)]
    arrival_times = [
        FIRST_SALE + timedelta(days=rng.randrange(70, 135), hours=rng.randrange(24))
        for _ in lines
    ]
    messages = [
        (3 * i, ts, *fields)
        for i, (ts, fields) in enumerate(zip(arrival_times, lines, strict=True))
    ]
    cutoff = datetime(2010, 4, 17)
    messages += [
        (-1, cutoff, *line(100)),
        (-2, cutoff - timedelta(microseconds=1), *line(100)),
    ]
    return messages + messages[:30]


def _make_export_lines() -> list[tuple]:
    valid_line = "7,10001,MUG,2,2010-03-14 02:30:00,1.5,7.0,Albrenia"
    csv_lines = [
        HEADER,
        valid_line,
        valid_line,
        "",
        " ",
        HEADER,
        HEADER + ",",
        HEADER.lower(),
        ",,,,,,,",
        valid_line + ",",
        "7,10001,MUG",
    ]
    for old, variants in {
        "MUG": [
            '"MUG, BLUE"',
            '"5"" MUG"',
            '""',
            " nan ",
            "back\\",
            '"a\\"',
            '""""',
            "#1 茶",
            "\t",
        ],
        ",2,": [
            ",six,",
            ",2.0,",
            ", 2,",
            ",+2,",
            ",-2147483648,",
            ",2147483648,",
            ',"2",',
            ",２,",
            ",,",
        ],
        "2010-03-14 02:30:00": [
            "2010-02-30 09:00:00",
            "2010-03-14",
            "2010-3-14 02:30:00",
            "2010-03-14T02:30:00",
        ],
        "02:30:00": ["24:00:00", "23:59:60", "02:30:00.5", "02:30:00Z"],
        "1.5": [
            "£1.5",
            "NaN",
            "Infinity",
            "1.5d",
            "-.5",
            "2.",
            "1e-3",
            "0x1p3",
            '"1,5"',
        ],
    }.items():
        csv_lines += [valid_line.replace(old, new) for new in variants]
    exports = [
        ("a.csv", "sheet1"),
        ("a.csv", "sheet2"),
        ("_b c+%20/é=[1]*.csv", "sheet2"),
        ("007", "sheet1"),
    ]
    rows = [
        (*export, line_number, text)
        for export in exports
        for line_number, text in enumerate(csv_lines, start=1)
    ]
    return [*rows, ("header.csv", "sheet1", 1, HEADER), ("", "sheet2", 1, valid_line)]


def _make_requests() -> list[tuple]:
    valid_json = json.dumps([record()])
    batches = [
        [record(), record(), record(lag_1=3.5, note="extra", event_date="2031-01-01")],
        [dict(reversed(record(lag_1=4e6, day_of_week=4.5).items()))],
        [record(lag_1=10**30, nested={"lag_7": [None]})],
        [
            record(),
            record(lag_7="12.5"),
            record(month=None),
            record(quarter=True),
            record(lag_28=[1]),
        ],
        [
            record(event_date=day)
            for day in (
                "2010-02-30",
                "2010-2-10",
                "2010-02-10 ",
                "2010-02-10\n",
                20100210,
                None,
            )
        ],
        [7, record(), None, "text", [record()], json.dumps(record()), {}],
        [{name.upper(): value for name, value in record().items()}],
        [None],
        [],
    ]
    payloads = [json.dumps(records) for records in batches] + [
        valid_json,
        valid_json,
        f"\n {json.dumps([record()], indent=1)}\r\n",
    ]
    payloads += [
        None,
        "",
        " ",
        "ping",
        "null",
        "12",
        json.dumps(record()),
        json.dumps(valid_json),
        valid_json[:-1],
        valid_json[:-9],
    ]
    payloads += [
        valid_json + "x",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json + "]",
        valid_json.replace('"', "'"),
    ]
    received_at = datetime(2013, 3, 10, 2, 30, 0, 250)
    return [
        (5 * i, received_at + timedelta(days=i), payload)
        for i, payload in enumerate(payloads)
    ]


def _make_log_lines(rng: Random) -> list[tuple]:
    def make_entry(**overrides) -> str:
        fields = {
            "timestamp": f"2013-01-0{rng.randrange(1, 4)}T07:00:00+00:00",
            "event_date": f"2013-01-0{rng.randrange(1, 9)}",
            "prediction": rng.uniform(50, 150),
        }
        return json.dumps(fields | overrides)

    lines = [make_entry() for _ in range(60)]
    timestamps = [
        "2013-01-01T23:30:00.123456-02:00",
        "2013-03-10T02:30:00Z",
        "2013-11-03T05:30:00.5+00:00",
    ]
    timestamps += [
        "2013-03-10T02:30:00",
        "2013-02-30T00:00:00+00:00",
        "yesterday",
        "2013",
        "",
        None,
        1357000000,
    ]
    lines += [make_entry(timestamp=ts) for ts in timestamps]
    event_dates = [
        "2013-01-03 00:00:00",
        "2013-01-03T09:30:00",
        "2013-01-031",
        "2013-13-01",
        "3/1/2013",
        "2013-1-3",
        "",
        None,
    ]
    lines += [make_entry(event_date=day) for day in event_dates]
    lines += [
        make_entry(prediction=value)
        for value in (None, NAN, INFINITY, "12.5", "NaN", True, [1.0], 120, -1e6)
    ]
    lines += [
        make_entry(origin=5, request_id="r-1", extra={"prediction": 0}),
        f"  {make_entry()} ",
        lines[0],
        lines[0],
    ]
    lines += [
        "",
        " ",
        "{}",
        "null",
        make_entry()[:-1],
        make_entry()[20:],
        make_entry() + make_entry(),
        f"[{make_entry()}]",
        make_entry() + ",",
    ]
    return [(10**10 + 7 * i, text) for i, text in enumerate(lines)]


def _make_holdout_rows(rng: Random) -> list[tuple]:
    def sample_amount() -> float | None:
        return (
            rng.choice([None, NAN, INFINITY, 0.0, 1e-9])
            if rng.random() < 0.15
            else rng.uniform(-20, 200)
        )

    rows = [
        (
            rng.choice([1, 2, -3]),
            rng.choice([*MODEL_NAMES, "random forest"]),
            rng.choice(["valid", "test", "test", "Test"]),
            rng.choice([None, 1, 2, 3]),
            date(2013, 1, rng.randrange(1, 5)),
            sample_amount(),
            sample_amount(),
        )
        for _ in range(500)
    ]
    tied_rows = [
        (4, model_name, phase, number, date(2013, 1, 1), 0.0, 5.0)
        for model_name in MODEL_NAMES
        for phase, number in (("valid", 2), ("valid", 1), ("test", None))
    ]
    return rows + rows[:30] + tied_rows


def _make_runs(rng: Random) -> list[tuple]:
    metric_variants = [
        None,
        {},
        {"RMSE": NAN},
        {"RMSE": -INFINITY},
        {"rmse": 0.0},
        {"RMSE": None},
        {"RMSE": 3.0, "MAPE": 9.0},
    ]
    metric_variants += [
        {"RMSE": 2.0, "MAE": NAN},
        {"RMSE": 2.0, "MAE": 1.0, "MAPE": 4.0},
    ] * 2
    return [
        (
            run_id,
            rng.choice(["shop", "Shop", "branch", "unregistered"]),
            rng.choice(
                ["Random Forest"] * 4
                + ["random forest", "Random Forest ", "Seasonal Trend", None]
            ),
            datetime(2013, 1, rng.randrange(1, 3)),
            rng.choice([None, {}, {"trees": "100"}]),
            rng.choice(metric_variants),
            rng.choice([None, {}, {"model_path": f"models/{run_id}"}]),
        )
        for run_id in ["1:Random Forest", *(f"run{i}" for i in range(120))]
    ]
