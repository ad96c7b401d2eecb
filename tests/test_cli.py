"""Test each CLI command using the shared test SparkSession."""

import os

import pytest

from tests.helpers import (
    HEADER,
    make_correction,
    make_trade_file,
    make_trade_fields,
    make_feed_message,
    read_report_lines,
    trade,
)
from tests.odd_tables import write_tables
from tradeloom.cli import main
from tradeloom.sources.versioned import VersionedTable
from tradeloom.streaming.feeds import MESSAGES


@pytest.fixture
def source(tmp_path) -> str:
    path = tmp_path / "trades.csv"
    path.write_text(
        f"{HEADER}\n2024-10-01,1,bronze,AAA,sell,2,3\n,1,bronze,AAA,sell,5,3\n"
    )
    return str(path)


def run(command: str) -> int:
    return main(command.split())


def test_batch_fails_on_blank_timestamps_unless_fill_is_enabled(
    spark, source, tmp_path
):
    batch_command = (
        f"batch --input {source} --output {tmp_path}/out --top-clients {tmp_path}/top"
    )
    assert run(batch_command) == 1
    assert not (tmp_path / "out").exists()
    assert (
        run(
            f"{batch_command} --no-pnl --blank-timestamps fill --fill-column delivered_at"
        )
        == 0
    )
    assert read_report_lines(tmp_path / "top") == ["user_id,total_volume", "1,7.0"]
    assert spark.table("agg_trades_weekly").count() == 2

    extracts_dir = tmp_path / "extracts"
    assert run(f"extracts --weekly {tmp_path}/out/weekly --output {extracts_dir}") == 0
    assert set(os.listdir(extracts_dir)) == {
        "weekly_volume",
        "top_symbols",
        "subtotals",
    }


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("land --input {source} --output {out}", "raw"),
        (
            "lake --data-dir {data} --output {out} --run-id today --table-name cli_lake",
            "weekly",
        ),
        (
            "lake --data-dir {data} --output {out} --update-no 1 --nulls-percent 0",
            "weekly",
        ),
        ("refresh --trades {trades} --output {out} --before 2025-01-01", ""),
        (
            "upsert --trades {trades} --output {out} --table-name cli_serving --load-no 1",
            "",
        ),
        (
            "backfill --trades {trades} --output {out} --first-week {day} --last-week {day}",
            "",
        ),
        (
            "gate --trades {trades} --output {out} --as-of 2025-01-01 --null-percent 5",
            "clean",
        ),
        ("reload --deliveries {data}/trade_files.parquet --output {out}", "weekly"),
        ("query --data-dir {data} --output {out} client_totals", ""),
        ("stream top-clients --landing {data} --output {out}", "report"),
    ],
)
def test_commands_write_output_tables(spark, table_of, source, tmp_path, line, table):
    files = [
        make_trade_file(
            "a.csv",
            "2024-10-01",
            make_trade_fields(user_id=1),
            make_trade_fields(user_id=2),
        )
    ]
    data_dir = write_tables(
        tmp_path, trades=[trade(user_id=1), trade(user_id=2)], trade_files=files
    )
    messages = [make_feed_message("2024-10-01", user_id=user_id) for user_id in (1, 2)]
    MESSAGES.land(table_of(messages, MESSAGES.name), data_dir)
    input_paths = {
        "source": source,
        "data": data_dir,
        "trades": f"{data_dir}/trades.parquet",
    }
    assert run(line.format(out=tmp_path / "out", day="2024-10-01", **input_paths)) == 0
    table_path = tmp_path / "out" / table
    if (table_path / "_versions").exists():
        assert VersionedTable.open(spark, str(table_path)).read().count() == 2
    else:
        assert spark.read.parquet(str(table_path)).count() == 2


def test_correction_propagates_to_dashboard_extracts(spark, tmp_path):
    amendment = make_correction(1, "amend", "2024-11-01", quantity="4")
    data_dir = write_tables(
        tmp_path, trades=[trade(row_id=1)], trade_corrections=[amendment]
    )
    table_args = f"--trades {data_dir}/trades.parquet --output {data_dir}/weekly"
    assert (
        run(f"backfill {table_args} --first-week 2024-10-01 --last-week 2024-10-01")
        == 0
    )
    assert (
        run(f"restate {table_args} --corrections {data_dir}/trade_corrections.parquet")
        == 0
    )
    assert run(f"extracts --weekly {data_dir}/weekly --output {data_dir}/extracts") == 0
    assert spark.read.parquet(f"{data_dir}/extracts/tier_pnl").first().total_pnl == -40


def test_released_batch_is_compacted_into_clean_layer(spark, tmp_path, capsys):
    rows = [trade(), trade(row_id=-1, source_name="desk", price=None)]
    correction = make_correction(-1, "amend", "2024-12-02") | {
        "received_at": rows[0]["ingested_at"]
    }
    data_dir = write_tables(tmp_path, trades=rows, correction_feed=[correction])
    gate_args = f"--output {data_dir}/out --as-of 2025-01-01"
    assert run(f"gate --trades {data_dir}/trades.parquet {gate_args}") == 0
    assert (
        run(f"release --corrections {data_dir}/correction_feed.parquet {gate_args}")
        == 0
    )
    assert (
        run(f"compact --table {data_dir}/out/clean")
        == run(f"folders --table {data_dir}/out/clean")
        == 0
    )
    (compacted_dir,) = capsys.readouterr().out.split()
    assert spark.read.parquet(compacted_dir).count() == 2


def test_live_stream_resumes_from_end_of_replay(spark, table_of, tmp_path):
    archived = [make_feed_message("2024-10-01"), make_feed_message("2024-10-02")]
    data_dir = write_tables(tmp_path, trade_messages=archived)
    output_dir = tmp_path / "out"
    replay_command = (
        f"replay top-clients --data-dir {data_dir} --output {output_dir} --periods 1"
    )
    assert (run(replay_command), run(replay_command)) == (0, 1)
    MESSAGES.land(
        table_of([archived[0], make_feed_message("2024-10-03")], MESSAGES.name),
        f"{output_dir}/landing",
    )
    assert (
        run(f"stream top-clients --landing {output_dir}/landing --output {output_dir}")
        == 0
    )
    assert spark.read.parquet(f"{output_dir}/report").first().total_volume == 3


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert "The expected daily deliveries" in capsys.readouterr().out
