"""Tests for the store and staging area: date range overwrites, failure recovery and compaction."""

import json
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterhouse.dates import ALL_TIME, DateRange
from meterhouse.warehouse import queries
from meterhouse.warehouse.compaction import (
    CompactionAction,
    FileLayout,
    compact,
    compaction_report,
)
from meterhouse.warehouse.retention import reclaim_storage
from meterhouse.warehouse.stage import from_tag_arrays
from meterhouse.warehouse.store import RECORDS, TAGS, UsageStore, to_store_tables
from tests.builders import charge, march, rows
from tests.comparison import assert_same_rows, connect_duckdb

RELOADED_DAYS = DateRange(march(2), march(4))


def staged(day, cost):
    tags = json.dumps(
        [{"name": "new", "value": cost}, {"name": "hidden-x", "value": ""}]
    )
    return charge(usage_date=march(day), cost=cost, tags=tags)


def collect_store_contents(store):
    """Return (day, cost, tag names) for each record. Orphaned tags have a null day and cost."""
    tag_names_df = (
        store.tags().groupBy("record_id").agg(F.sort_array(F.collect_list("tag_name")))
    )
    records_df = store.records().select("record_id", F.day("usage_date"), "cost")
    return rows(records_df.join(tag_names_df, "record_id", "full").drop("record_id"))


def stop(*_):
    raise OSError("made-up failure")


@pytest.fixture
def store(spark, make, folder):
    """Return a store with one record per day from 29 February to 5 March.

    The staging area has charges for 2, 4 and 6 March, but none for 3 March.
    """
    store = UsageStore(spark, f"{folder}/store")
    history = (
        charge(usage_date=march(day), cost=1, tags={"old": "x"}) for day in range(6)
    )
    store.import_history(*make.history(*history))
    staged_df = make.stage(staged(2, 7), staged(2, 7), staged(4, 8), staged(6, 9))
    store.stage.add(from_tag_arrays(staged_df))
    return store


COMMITTED = [
    (1, 1, ["old"]),
    (2, 7, ["hidden-x", "new"]),
    (2, 7, ["hidden-x", "new"]),
    (4, 8, ["hidden-x", "new"]),
    (5, 1, ["old"]),
    (29, 1, ["old"]),
]


def test_commit_overwrites_entire_range_and_is_idempotent(spark, store):
    february_folders = store.months(RECORDS)[date(2024, 2, 1)]
    for _ in range(2):
        assert store.commit([RELOADED_DAYS], "test") == 3
        assert collect_store_contents(UsageStore(spark, store.folder)) == COMMITTED
    assert store.months(RECORDS)[date(2024, 2, 1)] == february_folders


def test_failed_commit_leaves_store_unchanged_and_retry_succeeds(
    spark, store, monkeypatch
):
    before = collect_store_contents(store)
    monkeypatch.setattr(store, "publish", stop)
    with pytest.raises(OSError, match="made-up"):
        store.commit([RELOADED_DAYS], "test")

    reopened = UsageStore(spark, store.folder)
    assert collect_store_contents(reopened) == before
    reopened.commit([RELOADED_DAYS], "test")
    assert collect_store_contents(reopened) == COMMITTED


def test_stale_writer_fails_on_version_conflict(spark, store):
    UsageStore(spark, store.folder).purge(RELOADED_DAYS)
    with pytest.raises(FileExistsError):
        store.purge(ALL_TIME)


def test_commit_warns_on_row_count_mismatch(store, caplog):
    store.commit([RELOADED_DAYS], "test", expected=4)
    assert "read 4 charges but committed 3" in caplog.text


def test_retired_folders_lists_exactly_the_unreferenced_folders(spark, store):
    store.commit([RELOADED_DAYS], "test")
    store.commit([RELOADED_DAYS], "test")
    for path in store.retired_folders():
        shutil.rmtree(path)
    assert collect_store_contents(UsageStore(spark, store.folder)) == COMMITTED
    files = [
        str(path)
        for path in Path(store.folder).glob(f"data/*/table={RECORDS}/*/*.parquet")
    ]
    assert spark.read.parquet(*files).count() == len(COMMITTED)


def test_reclaim_storage_deletes_only_expired_data_from_current_run(
    spark, store, folder
):
    (february_dir,) = map(store.path, store.months(RECORDS)[date(2024, 2, 1)])
    store.purge(DateRange(march(0), march(1)))
    unmanaged_file = Path(february_dir, "note.txt")
    unmanaged_file.write_text("not a table's file")
    previous_run_dir = Path(store.path(f"data/{'0' * 32}"))
    previous_run_dir.mkdir()

    assert (
        reclaim_storage(spark, store.folder, f"{folder}/star", timedelta(hours=1)) == []
    )
    assert store.held(RECORDS).count() == 6 + 4
    for _ in range(2):
        remaining_dirs = reclaim_storage(
            spark, store.folder, f"{folder}/star", timedelta()
        )
        assert remaining_dirs == [str(previous_run_dir), str(unmanaged_file.parents[2])]
        assert list(unmanaged_file.parent.iterdir()) == [unmanaged_file]
        assert store.held(TAGS).count() == store.records().count() == 4


def test_purge_removes_associated_tags_and_empty_partitions(store):
    store.purge(DateRange(march(-10), march(3)))
    assert collect_store_contents(store) == [(4, 1, ["old"]), (5, 1, ["old"])]
    assert list(store.months(RECORDS)) == list(store.months(TAGS)) == [march(1)]
    assert store.latest_date() == march(5)
    store.purge(ALL_TIME)
    assert store.latest_date() is None


def test_import_history_rejects_non_empty_store(store, make):
    with pytest.raises(ValueError, match="holds records"):
        store.import_history(*make.history(charge()))


def test_rewind_drops_last_staged_day(store):
    assert store.stage.rewind(RELOADED_DAYS) == march(4)
    assert rows(store.stage.charges(), "usage_date") == [(march(2),), (march(2),)]
    store.stage.reset()
    assert store.stage.rewind(RELOADED_DAYS) == RELOADED_DAYS.first


def test_malformed_staged_tags_raise_error(make):
    with pytest.raises(PySparkException, match="not a JSON array"):
        from_tag_arrays(make.stage(charge(tags="[{made-up damage"))).collect()


@pytest.mark.parametrize(
    ("needed", "action"),
    [
        (120, "skip"),
        (95, "skip"),
        (94, "reorganize"),
        (70, "reorganize"),
        (69, "rebuild"),
    ],
)
def test_fragmentation_determines_compaction_action(needed, action):
    assert FileLayout(files=100, needed=needed).action == action


@pytest.fixture
def scattered(spark, sample, folder):
    """Return a fragmented store with one month of data split into six files per table."""
    tables = sample("sf0.01")
    store = UsageStore(spark, f"{folder}/store")
    history = to_store_tables(tables.records, tables.tags)
    month = DateRange.month_of(date(2024, 1, 1))
    store.replace_days(
        [month], {table: df.repartition(6) for table, df in history.items()}
    )
    return store


@pytest.mark.parametrize(
    ("files_needed", "action"),
    [(5, CompactionAction.REORGANIZE), (2, CompactionAction.REBUILD)],
)
def test_compaction_preserves_rows_and_is_idempotent(scattered, files_needed, action):
    before = rows(scattered.records()), rows(scattered.tags())
    size = scattered.files.size(scattered.path(*scattered.folders(RECORDS)))
    target_bytes = size.bytes // files_needed + 1

    report = compaction_report(scattered, compact(scattered, target_bytes))
    stats = report.where(F.col("table_name") == RECORDS).first()
    assert (stats.action, stats.files_before, stats.row_count) == (
        action,
        6,
        len(before[0]),
    )
    assert stats.files_after <= files_needed
    assert (rows(scattered.records()), rows(scattered.tags())) == before
    assert {month.before.action for month in compact(scattered, target_bytes)} == {
        CompactionAction.SKIP
    }


def test_rebuilt_partition_is_sorted_by_date(scattered):
    compact(scattered)
    days = [
        row.usage_date for row in scattered.records().select("usage_date").collect()
    ]
    assert days == sorted(days)


def test_failed_compaction_does_not_lose_data(spark, scattered, monkeypatch):
    monkeypatch.setattr(scattered, "publish", stop)
    with pytest.raises(OSError, match="made-up"):
        compact(scattered)
    assert UsageStore(spark, scattered.folder).version == scattered.version
    assert scattered.records().count() > 0


def test_commit_staged_range_matches_reference_query(spark, sample):
    data_dir = sample("sf0.001").folder
    result_df = queries.commit_staged_range(spark, data_dir)
    assert result_df.select("record_id").distinct().count() == result_df.count()
    fields = (
        "usage_date, subscription_guid, instance_id, meter_id, cost, consumed_quantity"
    )
    expected_sql = f"""
        SELECT record_id, false AS is_new, {fields},
               (SELECT count(*) FROM usage_tags t WHERE t.record_id = r.record_id) AS tag_rows
        FROM usage_records r WHERE usage_date NOT BETWEEN '2024-02-12' AND '2024-02-29'
        UNION ALL
        SELECT NULL, true, {fields}, coalesce(json_array_length(nullif(tags, '')), 0)
        FROM usage_stage WHERE usage_date BETWEEN '2024-02-12' AND '2024-02-29'
    """
    masked_ids_df = result_df.withColumn(
        "record_id", F.expr("if(is_new, NULL, record_id)")
    )
    assert_same_rows(masked_ids_df, connect_duckdb(data_dir), expected_sql)


def test_split_records_and_tags_preserves_tag_associations(spark, sample):
    data_dir = sample("sf0.001").folder
    fields = ["usage_date", "subscription_guid", "instance_id", "meter_id", "cost"]
    record_tags_df = (
        queries.split_records_and_tags(spark, data_dir)
        .groupBy("record_id", *fields)
        .agg(
            F.expr("sort_array(collect_list(concat(tag_name, '=', tag_value))) AS tags")
        )
    )
    expected_sql = f"""
        SELECT {", ".join(fields)}, list_sort([
            (tag ->> 'name') || '=' || (tag ->> 'value')
            FOR tag IN json_extract(coalesce(nullif(tags, ''), '[]'), '$[*]')
        ]) AS tags
        FROM usage_stage
    """
    assert_same_rows(
        record_tags_df.drop("record_id"), connect_duckdb(data_dir), expected_sql
    )
