"""Compare the CSV and JSON readers with Python's parsers. All corrupted inputs are synthetic."""

import csv
import gzip
import json
import random
import re
from unittest import mock

import pytest

from tests.comparison import assert_rows_equal
from tests.helpers import (
    HEADER,
    list_data_files,
    make_trade_fields,
    count_shuffled_rows,
)
from tests.odd_tables import generate_edge_case_tables
from tradeloom.functions.text import WHITE_SPACE
from tradeloom.operators.joins import BROADCAST_THRESHOLD_KEY
from tradeloom.schema import TRADE_FIELDS
from tradeloom.sources.csv_files import (
    parse_records,
    explode_delivery_lines,
    filter_good_records,
    read_records,
    unpack_deliveries,
)
from tradeloom.sources.exports import replace_database_table
from tradeloom.sources.filesystem import Location
from tradeloom.sources.inputs import read_table
from tradeloom.sources.messages import decode_messages


def reference_parse_csv(content: str) -> list[tuple]:
    lines = re.split("[\r\n]", content.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    header, *records = list(
        csv.reader(line for line in lines if line.strip(WHITE_SPACE))
    ) or [[]]
    columns = [name.strip(WHITE_SPACE).lower() for name in header]
    if len(set(columns)) < len(columns) or not set(TRADE_FIELDS) <= set(columns):
        return []
    rows = [
        dict(zip(columns, cells, strict=False))
        for cells in records
        if len(cells) <= len(columns)
    ]
    return [tuple(map(row.get, TRADE_FIELDS)) for row in rows]


@pytest.fixture(scope="module")
def odd_records() -> list[tuple]:
    files = generate_edge_case_tables()["trade_files"]
    return [
        (file["file_id"], *row)
        for file in files
        for row in reference_parse_csv(file["content"])
    ]


def test_chunked_deliveries_match_reference_parser(spark, odd_dir, odd_records):
    lines_df = explode_delivery_lines(
        read_table(spark, odd_dir, "trade_files"), chunk_lines=4
    )
    assert_rows_equal(
        filter_good_records(parse_records(lines_df)).select("file_id", *TRADE_FIELDS),
        odd_records,
    )


@pytest.mark.parametrize(("split_bytes", "broadcast_bytes"), [(2**27, 2**20), (500, 0)])
def test_files_match_reference_parser_for_any_split_size(
    spark, configure, odd_dir, odd_records, tmp_path, split_bytes, broadcast_bytes
):
    unpack_deliveries(read_table(spark, odd_dir, "trade_files"), str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    configure(BROADCAST_THRESHOLD_KEY, broadcast_bytes)
    records_df = filter_good_records(read_records(spark, str(tmp_path)))
    assert_rows_equal(records_df.select("file_id", *TRADE_FIELDS), odd_records)


def test_deliveries_unpack_identically_on_remote_and_mounted_filesystems(
    spark, odd_dir, tmp_path
):
    def unpack_and_read(dir_name: str) -> dict:
        output_dir = tmp_path / dir_name
        unpack_deliveries(read_table(spark, odd_dir, "trade_files"), str(output_dir))
        return {
            file.parent.relative_to(output_dir): file.read_bytes()
            for file in list_data_files(output_dir)
        }

    with mock.patch.object(Location, "mounted_path", return_value=None):
        expected = unpack_and_read("remote")
    assert expected and unpack_and_read("a mount") == expected


def test_identical_files_with_different_names_are_both_read_even_if_compressed(
    spark, tmp_path
):
    content = f"{HEADER}\n2024-10-01,1,gold,AAA,buy,1,1\n"
    (tmp_path / "a b.csv").write_text(content)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content.encode()))
    records_df = filter_good_records(read_records(spark, str(tmp_path)))
    assert records_df.select("file_id").distinct().count() == 2


@pytest.mark.parametrize("split_bytes", [2**27, 200])
def test_header_is_first_non_blank_line_for_any_split_size(
    spark, configure, tmp_path, split_bytes
):
    record = "2024-10-01,1,gold,AAA,buy,1,1"
    (tmp_path / "junk.csv").write_text("\n" * 900 + f"junk,line\n{HEADER}\n{record}")
    (tmp_path / "late.csv").write_text("\n" * 900 + f"{HEADER}\n" * 30 + record)
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    records_df = read_records(spark, str(tmp_path)).dropna(subset="record")
    assert dict(records_df.groupBy("problem").count().collect()) == {
        "missing_columns": 2,
        None: 30,
    }


@pytest.mark.parametrize("split_bytes", [2**27, 150])
def test_multiline_csv_preserves_quoted_line_breaks(
    spark, configure, tmp_path, split_bytes
):
    remarks = [
        "plain",
        "a\nb",
        '\r\n\r\n "x",\r',
        f"\n{HEADER}\n",
        "line\n" * 90,
        '""',
        "NA",
    ]
    for name, line_ending in {"lf": "\n", "crlf": "\r\n", "cr": "\r"}.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            writer = csv.writer(
                file, lineterminator=line_ending, quoting=csv.QUOTE_NONNUMERIC
            )
            writer.writerows([[], ["remark", *TRADE_FIELDS]])
            writer.writerows(
                [remark, *make_trade_fields().values()] for remark in remarks
            )
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    records_df = read_records(
        spark, str(tmp_path), "multiline-csv", ["remark", "absent"]
    )
    expected = [(None, remark, None, "10") for remark in remarks] * 3
    assert_rows_equal(
        records_df.select("problem", "remark", "absent", "price"), expected
    )


def test_multiline_csv_shuffles_only_record_fragments(spark, configure, tmp_path):
    record = "2024-10-01,1,gold,AAA,buy,1,1"
    lines = [
        f'{record},"a\nb"' if i % 500 == 0 else f'{record},"c"' for i in range(3000)
    ]
    (tmp_path / "long.csv").write_text("\n".join([f"{HEADER},remark", *lines]))
    (tmp_path / "open.csv").write_text(f'{HEADER},remark\n{record},"never\nclosed')
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    remark_counts = {}

    def collect_remark_counts() -> None:
        records_df = read_records(spark, str(tmp_path), "multiline-csv", ["remark"])
        remark_counts.update(records_df.groupBy("remark").count().collect())

    assert count_shuffled_rows(spark, collect_remark_counts) < len(lines) / 10
    assert remark_counts == {"a\nb": 6, "c": 2994, '"never\nclosed': 1}


def test_skipped_files_produce_no_records(spark, tmp_path):
    (tmp_path / "old one.csv").write_text(f"{HEADER}\n2024-10-01,1,gold,OLD,buy,1,1\n")
    processed_df = read_records(spark, str(tmp_path)).select("file_id")
    (tmp_path / "new one.csv").write_text(f"{HEADER}\n2024-10-01,1,gold,NEW,buy,1,1\n")
    assert_rows_equal(
        read_records(spark, str(tmp_path), skip=processed_df).select("symbol"),
        [("NEW",)],
    )


def test_json_numbers_preserve_original_text(spark):
    literals = ["1.50", "1e3", "1e400", "-0", "12345678901234567890.0", "1E-2"]
    extra_fields = r'"note": "a \"symbol\": 1, \\", "hops": [1, 2.0]'
    payloads = [
        (f'{{{extra_fields}, "symbol" : {number} }}',)
        for number in [*literals, "01", "1.", "+1"]
    ]
    decoded_df = decode_messages(spark.createDataFrame(payloads, "payload string"))
    assert [row.symbol for row in decoded_df.collect()] == [*literals, None, None, None]


def test_unknown_format_raises_value_error(spark):
    with pytest.raises(ValueError, match="xlsx"):
        read_records(spark, "anywhere", "xlsx")


def reference_parse_message(payload: str | None) -> tuple:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        body = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        body = None
    return (False, body.get("symbol")) if isinstance(body, dict) else (True, None)


def test_malformed_payload_detection_matches_reference_parser(spark):
    valid_json = json.dumps(
        {"meta": {"symbol": "B", "hops": [1, {}]}} | make_trade_fields(symbol='Ö "A"')
    )
    rng = random.Random(3)
    payloads = [
        None,
        "null",
        "1",
        '"text"',
        "{},{}",
        "{}]",
        '{},{"_length":1}]}',
        "{'a':1}",
    ]
    payloads += [
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"_length":2}',
        f"\t{valid_json}\r\n",
    ]
    payloads += [valid_json[:end] for end in range(len(valid_json) + 1)]
    for _ in range(1500):
        offset = rng.randrange(len(valid_json) + 1)
        num_replaced = rng.randint(0, 2)
        payloads.append(
            valid_json[:offset]
            + rng.choice('{}[]",:\\ \nx')
            + valid_json[offset + num_replaced :]
        )

    messages_df = spark.createDataFrame(
        list(enumerate(payloads)), "message_id int, payload string"
    )
    decoded_df = decode_messages(messages_df).select(
        "payload", "is_malformed", "symbol"
    )
    assert_rows_equal(
        decoded_df,
        [(payload, *reference_parse_message(payload)) for payload in payloads],
    )


def test_database_table_is_overwritten():
    mock_df = mock.Mock()
    replace_database_table(mock_df, "jdbc:made-up", "weekly", {"numPartitions": "4"})
    mock_df.write.jdbc.assert_called_once_with(
        "jdbc:made-up", "weekly", mode="overwrite", properties={"numPartitions": "4"}
    )
