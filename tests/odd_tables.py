"""Generate small edge-case input tables. All data, including the corrupted text, is synthetic.

Values are sampled from short lists so that ties, duplicates and boundary cases are common. The data
is skewed: one user, symbol, source, file name and duplicate group each hold a large share of rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tradeloom.schema import TRADE_FIELDS

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_FIELDS = {field: _ID if field == "user_id" else _TEXT for field in TRADE_FIELDS}
_PERIOD = {"expected_from": pa.date32(), "expected_to": pa.date32()}
_SOURCE = {"source_name": _TEXT}
_CORRECTION = {
    "correction_id": _ID,
    "row_id": _ID,
    "change_type": _TEXT,
    "corrected_at": _TIME,
    **_FIELDS,
}

SCHEMAS = {
    "trades": {
        "row_id": _ID,
        **_FIELDS,
        "remark": _TEXT,
        **_SOURCE,
        "ingested_at": _TIME,
    },
    "trade_files": {
        "file_id": _ID,
        "file_name": _TEXT,
        **_SOURCE,
        "delivered_at": _TIME,
        "content": _TEXT,
    },
    "trade_messages": {
        "message_id": _ID,
        **_SOURCE,
        "published_at": _TIME,
        "payload": _TEXT,
    },
    "trade_corrections": _CORRECTION,
    "correction_feed": {**_CORRECTION, "received_at": _TIME},
    "expected_users": {"user_id": _ID, "client_type": _TEXT, **_PERIOD},
    "expected_symbols": {"symbol": _TEXT, **_PERIOD},
    "expected_sources": {**_SOURCE, **_PERIOD, "max_delay_minutes": pa.int32()},
}

_DAYS = [
    datetime(2024, month, day)
    for month, day in [
        (9, 30),
        (10, 1),
        (10, 28),
        (11, 1),
        (11, 3),
        (11, 5),
        (12, 1),
        (12, 24),
    ]
]
_HOURS = [timedelta(hours=hours) for hours in (0, 0, 1, 1.5, 6, 12, 24)]
_LAGS = [
    *_HOURS,
    timedelta(hours=6, microseconds=1),
    timedelta(hours=-2),
    timedelta(days=8),
]
_SOURCES = ["hub", "hub", "desk", "Desk ", "a/b=c", ""]
_TYPICAL_VALUES = {
    "user_id": [1, 1, 1, 2, 3, 5, 10, -5],
    "client_type": ["gold", "silver", "bronze", "bronze"],
    "symbol": ["AAA", "AAA", "AAA", "BBB", "ÖÖ"],
    "side": ["buy", "sell"],
    "quantity": ["1", "2", "10", "0.5", "40"],
    "price": ["10", "10", "10.25", "9.75", "10.5", "10", "20"],
}
_EDGE_CASE_VALUES = {
    "timestamp": [
        None,
        "",
        " ",
        "\t\xa0",
        "NA",
        " NA",
        "not_a_date",
        "2024-02-30",
        "2024-10-01 24:00:00",
        "2024-10-01 10:00:60",
        "2024-10-01",
        "2024-10-01Z",
        "2024-10-01T10:00",
        "2024-10-1 10:00",
        "\u20032024-10-01 23:59:59.999999-05:00\xa0",
        "2024-10-01T10:00:00.1234567",
        "2024",
        "2024-03-10 02:30:00",
        "2025-01-01 00:00:00",
        "2025-01-01 00:00:00.000001",
        "1677-12-31",
        "1678-01-01",
        "2261-12-31 23:59Z",
        "2262-01-01",
        "1969-12-31 23:59:59",
        "2024-12-31 09:00",
    ],
    "user_id": [None, None, 0, 77, 2**53],
    "client_type": [
        None,
        " GOLD\t",
        "\xa0Bronze",
        "platinum",
        "gоld",
        " ",
        "null",
        "Null",
    ],
    "symbol": [
        None,
        " aaa ",
        "öö",
        "  ",
        "NA",
        "na",
        "A,B",
        'A"B',
        "\U0001f4c8",
        "Ａ",
        "Z" * 300,
    ],
    "side": [None, " SELL ", "Buy", "hold", "", "\u3000"],
    "quantity": [
        None,
        "0",
        "-0",
        "-3",
        "+2",
        "1e1",
        "10.0",
        ".5",
        "5.",
        " 2\xa0",
        "1,000",
        "5d",
        "0x1F",
        "1e999",
        "Infinity",
        "NaN",
        "٣",
        ".",
        " ",
        "1_0",
    ],
    "price": [
        None,
        "0",
        "-1.5",
        "5000",
        "400",
        "5",
        "0.125",
        "12,50",
        "$3.10",
        "inf",
        "1E1",
        "NA",
    ],
}


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to the directory as Parquet. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    trades = _generate_trades(rng)
    return {
        "trades": trades,
        "trade_files": _generate_files(rng, trades),
        "trade_messages": _generate_messages(rng, trades),
        "trade_corrections": _generate_corrections(rng, trades),
        "expected_users": [
            {
                "user_id": user_id,
                "client_type": _generate_value(rng, "client_type"),
                **_generate_period(rng),
            }
            for user_id in (1, 2, 3, 10, -5, 0, 404, 405, 406)
        ],
        "expected_symbols": [
            {"symbol": symbol, **_generate_period(rng)}
            for symbol in ("AAA", "bbb", "ÖÖ", "", "NEVER")
        ],
        "expected_sources": [
            {"source_name": name, **_generate_period(rng), "max_delay_minutes": minutes}
            for name, minutes in [
                ("hub", 90),
                ("desk", None),
                ("", 2**31 - 1),
                ("never", 0),
            ]
        ],
        "correction_feed": _generate_out_of_order_corrections(rng, trades),
    }


def _generate_value(rng: random.Random, field: str) -> object:
    return rng.choice(
        _EDGE_CASE_VALUES[field] if rng.random() < 0.12 else _TYPICAL_VALUES[field]
    )


def _generate_trade(rng: random.Random) -> dict:
    event_time = rng.choice(_DAYS) + rng.choice(_HOURS)
    return {
        "timestamp": (
            rng.choice(_EDGE_CASE_VALUES["timestamp"])
            if rng.random() < 0.15
            else str(event_time)
        ),
        **{field: _generate_value(rng, field) for field in _TYPICAL_VALUES},
        "source_name": rng.choice(_SOURCES),
        "ingested_at": event_time + rng.choice(_LAGS),
    }


def _generate_trades(rng: random.Random) -> list[dict]:
    duplicate_fields = dict(
        zip(TRADE_FIELDS, ["2024-11-03 01:30", 1, "gold", "AAA", "buy", "1", "10"])
    )
    rows = [_generate_trade(rng) for _ in range(800)] + [
        _generate_trade(rng) | duplicate_fields for _ in range(400)
    ]
    row_ids = rng.sample(range(-(10**12), 10**12), len(rows))
    return [row | {"row_id": row_id} for row, row_id in zip(rows, row_ids, strict=True)]


def _generate_csv(rng: random.Random, trades: list[dict]) -> str:
    def format_cell(value: object) -> str:
        text = "" if value is None else str(value)
        is_quoted = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    columns = rng.sample([*TRADE_FIELDS, "remark"], 8)[: rng.choice([8, 8, 8, 8, 7])]
    columns += rng.choice([[], [], [], [], [""], ["price"]])
    lines = [
        ",".join(
            format_cell(rng.choice([name, name.upper(), f" {name}\xa0"]))
            for name in columns
        )
    ]
    for trade in rng.sample(trades, rng.choice([0, 3, 12, 30])):
        row = trade | {"remark": 'said "no, thanks"'}
        row["user_id"] = rng.choice(
            [row["user_id"]] * 8 + ["guest", " +1", "1.0", "9" * 20]
        )
        cells = [format_cell(row.get(name)) for name in columns]
        lines.append(",".join(rng.choice([cells] * 10 + [cells[:-2], [*cells, ""]])))
    for noise_line in rng.sample(["", " \xa0", lines[0], ",,,"], 2):
        lines.insert(rng.randint(1, len(lines)), noise_line)
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    prefix = rng.choice(["", "", "\ufeff", f"\ufeff\xa0{line_ending}{line_ending}"])
    return prefix + line_ending.join(lines) + rng.choice(["", line_ending])


def _generate_files(rng: random.Random, trades: list[dict]) -> list[dict]:
    contents = [_generate_csv(rng, trades) for _ in range(30)]
    contents += [
        "",
        "\ufeff",
        " \n\t\r\n ",
        ";".join(TRADE_FIELDS),
        ",".join(TRADE_FIELDS),
    ]
    contents += contents[:1] * 10
    return [
        {
            "file_id": file_id,
            "file_name": rng.choice(
                ["hot.csv", "Hot.csv", "hot.csv", f"in/{file_id % 12}.csv"]
            ),
            "source_name": rng.choice(_SOURCES),
            "delivered_at": rng.choice([*_DAYS, datetime(2024, 12, 31)]),
            "content": content,
        }
        for file_id, content in zip(rng.sample(range(-9, 999), len(contents)), contents)
    ]


def _generate_messages(rng: random.Random, trades: list[dict]) -> list[dict]:
    messages = []
    for message_id, trade in zip(rng.sample(range(9999), 400), rng.sample(trades, 400)):
        body = {field: trade[field] for field in rng.sample(TRADE_FIELDS, 7)}
        body |= rng.choice(
            [{}, {}, {"quantity": 2.5}, {"user_id": "3"}, {"meta": {"price": [1]}}]
        )
        payload = json.dumps(body, ensure_ascii=rng.random() < 0.5)
        malformed = [
            None,
            "",
            "null",
            "[]",
            "ping",
            payload[:-1],
            f"[{payload}]",
            f"{payload} x",
            payload * 2,
        ]
        payloads = (
            [*malformed, "{}", f" {payload}\n"] if rng.random() < 0.15 else [payload]
        )
        messages.append(
            {
                "message_id": message_id,
                "source_name": trade["source_name"],
                "published_at": trade["ingested_at"],
                "payload": rng.choice(payloads),
            }
        )
    return messages + rng.sample(messages, 30) + messages[:1] * 200


def _generate_corrections(rng: random.Random, trades: list[dict]) -> list[dict]:
    row_ids = [trade["row_id"] for trade in rng.sample(trades, 120)] + list(range(15))
    corrections = [
        _generate_trade(rng)
        | {
            "correction_id": correction_id,
            "row_id": rng.choice([row_ids[0], *rng.sample(row_ids, 2)]),
            "change_type": rng.choice(
                ["amend"] * 4 + ["cancel"] * 3 + ["Amend", "review", None]
            ),
            "corrected_at": rng.choice(_DAYS),
        }
        for correction_id in rng.sample(range(9999), 400)
    ]
    return corrections + rng.sample(corrections, 30)


def _generate_out_of_order_corrections(
    rng: random.Random, trades: list[dict]
) -> list[dict]:
    """Generate mostly valid corrections that cover most rows and arrive out of order."""
    corrections = []
    for correction_id, trade in enumerate(rng.choices(trades, k=3000)):
        valid_fields = {
            field: rng.choice(values) for field, values in _TYPICAL_VALUES.items()
        }
        corrections.append(
            (
                _generate_trade(rng)
                if rng.random() < 0.1
                else valid_fields | {"timestamp": "2024-10-02"}
            )
            | {
                "correction_id": correction_id,
                "row_id": rng.choice([trade["row_id"]] * 20 + [7]),
                "change_type": rng.choice(["amend"] * 6 + ["cancel"] * 3 + [None]),
                "corrected_at": rng.choice(_DAYS),
                "received_at": trade["ingested_at"]
                + timedelta(hours=rng.randint(-40, 120)),
            }
        )
    return corrections + rng.sample(corrections, 30)


def _generate_period(rng: random.Random) -> dict:
    starts = [
        None,
        None,
        date(2020, 1, 1),
        date(2024, 10, 1),
        date(2024, 10, 2),
        date(2025, 1, 1),
    ]
    ends = [
        None,
        date(9999, 12, 31),
        date(2024, 11, 4),
        date(2024, 11, 3),
        date(2024, 12, 31),
    ]
    return {"expected_from": rng.choice(starts), "expected_to": rng.choice(ends)}
