"""Tests for jobs that load the store from a fake billing service, CSV files and feed batches."""

from datetime import date
from pathlib import Path

import pytest

from meterhouse.cross_checks import load_cross_check_sql
from meterhouse.dates import DateRange
from meterhouse.plans import queries, service_loads
from meterhouse.plans.feed_loads import (
    QUARANTINE_SCHEMAS,
    INVALID_CHARGES_TABLE,
    apply_batches,
)
from meterhouse.plans.file_loads import (
    QUARANTINED_TABLE,
    land_exports,
    log_rejected_files,
    reconcile_landing,
    stage_files,
)
from meterhouse.plans.service_loads import daily_load, load_range, resume_load
from meterhouse.star.refresh import Star
from meterhouse.warehouse.stage import from_tag_arrays
from meterhouse.warehouse.store import RECORDS, UsageStore
from meterhouse.warehouse.table_set import TableSet
from tests.builders import HEADER, charge, csv_file, march, record_line, rows
from tests.comparison import assert_same_rows, connect_duckdb


def export(cost, *days):
    lines = (
        record_line(usage_date=march(day), cost=cost, tags='{"a":1}') for day in days
    )
    return csv_file(*lines)


def stored(store):
    """Reload the store and return a (day, cost) pair per record, where day 1 is 1 March."""
    store.reload()
    records = rows(store.records(), "usage_date", "cost")
    return [((day - march(0)).days, cost) for day, cost in records]


def outcomes(month_results):
    return [result.outcome for result in month_results]


@pytest.fixture
def store(spark, make, folder):
    """Create a store with one record of cost 1 per day from 26 February to 1 March."""
    store = UsageStore(spark, f"{folder}/store")
    store.import_history(
        *make.history(*(charge(usage_date=march(day)) for day in range(-3, 2)))
    )
    return store


def test_daily_load_restates_compacts_and_refreshes(spark, make, store, folder):
    service = make.service(
        (2, 1, 200, export(5, -3, 0, 0)), (3, 1, 200, export(6, 0, 2, 9, 10))
    )
    month_results = daily_load(service, store.folder, f"{folder}/star", today=march(10))

    assert outcomes(month_results) == ["committed", "committed"]
    assert stored(store) == [(-3, 1), (-2, 1), (0, 5), (0, 5), (2, 6), (9, 6)]
    assert [len(folders) for folders in store.months(RECORDS).values()] == [1, 1]
    star = Star(spark, f"{folder}/star")
    assert rows(star.read("fact_usage"), "record_id") == rows(
        store.records(), "record_id"
    )
    assert star.read("bridge_tag").select("record_id").distinct().count() == 4


def test_failed_month_keeps_earlier_commits_and_skips_star_refresh(
    spark, make, store, folder
):
    service = make.service(
        (2, 1, 200, export(5, 0)), (3, 1, 401, []), (4, 1, 200, export(7, 33))
    )
    month_results = daily_load(
        service, store.folder, f"{folder}/star", today=date(2024, 4, 9)
    )

    assert outcomes(month_results) == ["committed", "failed", "not_run"]
    assert stored(store) == [(-3, 1), (-2, 1), (0, 5), (1, 1)]
    assert Star(spark, f"{folder}/star").version.number == 0


def test_failed_compaction_does_not_block_star_refresh(
    spark, make, store, folder, monkeypatch
):
    def fail_compaction(_):
        raise OSError("made-up failure")

    monkeypatch.setattr(service_loads, "compact", fail_compaction)
    daily_load(make.service(), store.folder, f"{folder}/star", today=march(10))
    assert Star(spark, f"{folder}/star").read("fact_usage").count() == 5


def test_month_without_charges_in_range_preserves_existing_records(make, store):
    records_before = stored(store)
    service = make.service((2, 1, 404, []), (3, 1, 200, export(6, 0, 20)))
    month_results = load_range(service, store.folder, DateRange(march(-3), march(5)))
    assert outcomes(month_results) == ["no_rows", "no_rows"]
    assert stored(store) == records_before


def test_resumed_load_keeps_days_staged_before_interruption(make, store):
    date_range = DateRange(march(-3), march(0))
    records_before = stored(store)
    staged_df = make.stage(*(charge(usage_date=march(day), cost=2) for day in (-3, -1)))

    store.stage.add(from_tag_arrays(staged_df))
    stage_version = store.stage.version
    for response in [(2, 1, 400, []), (2, 1, 200, [*export(9, 0), "made-up damage"])]:
        assert (
            resume_load(make.service(response), store.folder, date_range).outcome
            == "failed"
        )
        assert (stored(store), store.stage.version) == (records_before, stage_version)

    service = make.service((2, 1, 200, export(5, -3, -2, -1, -1, 0)))
    assert resume_load(service, store.folder, date_range).committed == 4
    assert stored(store) == [(-3, 2), (-1, 5), (-1, 5), (0, 5), (1, 1)]


def test_each_file_is_staged_or_rejected_atomically(store, make, folder):
    input_dir = Path(folder, "in box")
    input_dir.mkdir()
    multiline_row = record_line(additional_info='{\n "a": 1\n}', cost=3)
    (input_dir / "good.csv").write_text(
        "\r\n".join([*export(2, 1, 40), multiline_row]), "utf-8-sig"
    )
    # Simulate a download truncated inside a quoted field.
    (input_dir / "cut.csv").write_text("\n".join([*export(9, 1), '1,"Shared']), "utf-8")
    store.stage.add(from_tag_arrays(make.stage(charge(cost=8))))

    (rejected,) = stage_files(
        store.stage, str(input_dir), DateRange.month_of(march(1))
    ).collect()
    assert rejected.path.endswith("cut.csv")
    assert (rejected.line_no, rejected.reason, rejected.line_text) == (
        4,
        "shape",
        '1,"Shared',
    )
    assert rows(store.stage.charges(), "cost", "additional_info") == [
        (2, ""),
        (3, '{\n "a": 1\n}'),
    ]


def test_records_and_headers_may_span_any_number_of_lines(store, folder):
    input_dir = Path(folder, "inbox")
    header = ["a\nnote", *HEADER]
    long_text = "x\n" * 66_000
    input_dir.mkdir()
    lines = (
        record_line(header, additional_info=text) for text in ("a", long_text, "z")
    )
    (input_dir / "usage.csv").write_text(
        "\n".join(csv_file(*lines, header=header)), "utf-8"
    )
    assert stage_files(
        store.stage, str(input_dir), DateRange.month_of(march(1))
    ).isEmpty()
    assert rows(store.stage.charges(), "additional_info") == [
        ("a",),
        (long_text,),
        ("z",),
    ]


def test_staging_does_not_create_a_directory_per_input_file(store, folder, caplog):
    input_dir = Path(folder, "inbox")
    input_dir.mkdir()
    for number in range(60):
        bad_lines = ["made-up damage"] * (number % 2)
        (input_dir / f"{number}.csv").write_text(
            "\n".join([*export(number, 1), *bad_lines]), "utf-8"
        )
    rejected_df = stage_files(store.stage, str(input_dir), DateRange.month_of(march(1)))
    assert rows(store.stage.charges(), "cost") == [(cost,) for cost in range(0, 60, 2)]
    assert [len(folders) for folders in store.stage.version.folders.values()] == [1, 1]
    assert log_rejected_files(rejected_df, shown=4) == 30
    assert "refused 26 more files" in caplog.text


def test_rerun_after_interruption_leaves_no_gaps_or_duplicates(make, store, folder):
    service = make.service(
        (2, 1, 200, export(5, -1, 0)), (3, 1, 200, export(6, 1, 9, 10))
    )
    star_dir = f"{folder}/star"
    daily_load(
        service,
        store.folder,
        star_dir,
        march(10),
        should_stop=lambda m: m.first == march(1),
    )
    assert stored(store) == [(-3, 1), (-2, 1), (-1, 5), (0, 5), (1, 1)]
    daily_load(service, store.folder, star_dir, march(11))
    assert stored(store) == [(-3, 1), (-2, 1), (-1, 5), (0, 5), (1, 6), (9, 6), (10, 6)]


def test_landing_is_idempotent(make, folder):
    corrupt_export = [*export(2, 1, 1, 0), "made-up damage"]
    service = make.service((3, 1, 200, corrupt_export), (3, 2, 500, export(2, 1)))
    for _ in range(2):
        landing = land_exports(service.exports, service.lines, folder)
    reconciled_df = reconcile_landing(service.exports, service.lines, landing)
    assert rows(reconciled_df) == [(1, march(1), 4, 1, 1, 2, 4, 2)]
    assert rows(landing.read(QUARANTINED_TABLE)) == [
        (1, 1, 6, "shape", "made-up damage")
    ]


def test_batches_apply_in_fetch_order_unless_empty_or_invalid(
    spark, make, store, folder
):
    batches = make.batches(
        (9, -1, 1, 1), (2, 0, 1, 2), (3, 1, 1, 2), (4, -3, 1, 3), (5, -3, 1, 4)
    )
    feed = make.feed(
        *(charge(batch_id=9, usage_date=march(day), cost=9) for day in (-1, 0, 1)),
        charge(batch_id=2, usage_date=march(1), cost=2),
        charge(batch_id=3, usage_date=march(1), cost=3, account_name=None),
        charge(batch_id=3, usage_date=march(7), cost=10**6),
        charge(batch_id=4, usage_date=march(1), cost=4),
        charge(batch_id=4, usage_date=march(1), cost=10**6),
        charge(batch_id=5, usage_date=march(7), cost=5),
    )
    for _ in range(2):
        apply_batches(store, feed, batches, f"{folder}/quarantine")
        assert stored(store) == [(-3, 1), (-2, 1), (-1, 9), (1, 3)]
    quarantine = TableSet(spark, f"{folder}/quarantine", QUARANTINE_SCHEMAS).read(
        INVALID_CHARGES_TABLE
    )
    assert rows(quarantine, "batch_id", "cost", "reason") == [(4, 10**6, "limit")]


def test_initial_load_matches_daily_load_with_empty_history(spark, sample):
    data_dir = sample("sf0.001").folder
    loaded_df = queries.initial_usage_load(spark, data_dir)
    assert loaded_df.select("record_id").distinct().count() == loaded_df.count() > 0

    connection = connect_duckdb(data_dir)
    connection.execute("CREATE TABLE no_records AS FROM usage_records LIMIT 0")
    connection.execute("CREATE OR REPLACE VIEW usage_records AS FROM no_records")
    totals = spark.sql(
        """SELECT usage_date, subscription_guid, count(*) AS records, sum(cost) AS cost,
                  sum(consumed_quantity) AS quantity, sum(tag_rows) AS tag_rows
           FROM {loaded} GROUP BY ALL""",
        loaded=loaded_df,
    )
    assert_same_rows(totals, connection, load_cross_check_sql()["daily_usage_load"])
