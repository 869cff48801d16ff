"""End-to-end tests for the command-line interface."""

import os

import pytest

from meterhouse.cli import COMMANDS, main
from meterhouse.warehouse.store import UsageStore
from tests.builders import charge, guid, rows


@pytest.mark.parametrize(
    "command", [command.__name__.replace("_", "-") for command in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"meterhouse {command}" in capsys.readouterr().out


def test_history_import_to_report_end_to_end(spark, sample, folder, capsys):
    data_args = ["--data", sample("sf0.001").folder]
    store_args = ["--store", f"{folder}/store"]
    star_args = ["--star", f"{folder}/star"]
    output_path = f"{folder}/report"
    steps = [
        ["import-history", *data_args, *store_args],
        ["stage-table", *data_args, *store_args],
        ["commit", *store_args, "--days", "2024-02-12..2024-02-29"],
        ["purge", *store_args, "--days", "2023-01-01..2023-06-30"],
        ["refresh-star", *store_args, *star_args],
        ["report", *star_args, "--rollup", "meter", "--output", output_path],
        ["retired", *store_args, *star_args],
    ]
    assert [main(step) for step in steps] == [0] * len(steps)

    (total,) = spark.read.parquet(output_path).where("depth = 0").collect()
    assert total.records == UsageStore(spark, f"{folder}/store").records().count()
    assert "part=2023-06-01..2023-06-30" in capsys.readouterr().out


def test_reports_and_exports_apply_filters(spark, make, folder):
    history = make.history(
        charge(meter_name="a, b", cost=1, account_owner_email="kim"),
        charge(meter_name="C", cost=2, subscription_guid=guid(2)),
        charge(meter_name="c", cost=4, subscription_guid=guid(2), account_id=9),
        charge(meter_name="d", cost=8),
    )
    UsageStore(spark, f"{folder}/store").import_history(*history)
    store_args = ["--store", f"{folder}/store"]
    star_args = ["--star", f"{folder}/star"]
    assert (
        main(["refresh-star", *store_args, *star_args])
        == main(["grant-access", *store_args, *star_args])
        == 0
    )

    def run_with_filters(command, *options):
        output_path = f"{folder}/{command}-{len(options)}"
        filters = [
            "--keep",
            "meter_name=a, b",
            "meter_name=c",
            "--drop",
            "account_id=9",
        ]
        assert (
            main([command, *star_args, *filters, *options, "--output", output_path])
            == 0
        )
        return output_path

    assert rows(
        spark.read.parquet(run_with_filters("report", "--measures", "cost", "records"))
    ) == [(3, 2)]
    assert rows(
        spark.read.parquet(run_with_filters("report", "--viewer", "KIM")), "cost"
    ) == [(1,)]
    assert rows(spark.read.parquet(run_with_filters("extract")), "cost") == [(1,), (2,)]
    for command in ("drill-through", "statement"):
        output_df = spark.read.csv(run_with_filters(command), header=True)
        assert rows(output_df, "cost_text") == [("1.00",), ("2.00",)]


def test_rejects_commands_that_would_accidentally_erase_data(spark, folder):
    assert (
        main(["refresh-star", "--store", f"{folder}/typo", "--star", f"{folder}/star"])
        == 1
    )
    assert main(["commit", "--store", folder, "--days", "2024-02-01..2024-02-29"]) == 1
    assert os.listdir(folder) == []


def test_incomplete_backfill_returns_nonzero_exit_code(spark, sample, folder, capsys):
    failing_args = [
        "--data",
        sample("sf0.001").folder,
        "--days",
        "2024-05-01..2024-06-02",
    ]
    assert main(["backfill", "--store", folder, *failing_args]) == 1
    assert "2024-06-01..2024-06-02 not_run" in capsys.readouterr().out
