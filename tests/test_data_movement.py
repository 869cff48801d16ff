"""Test that wide rows are written without shuffles or sorts and that task sizes stay bounded."""

import re
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from meterhouse.dates import DateRange
from meterhouse.insights.synonyms import cost_by_merged_tag
from meterhouse.operators import frames
from meterhouse.plans import queries as plans
from meterhouse.plans.service_loads import resume_load
from meterhouse.reports.model import UsageModel
from meterhouse.runtime.session import unsorted_writes
from meterhouse.sources.export_files import read_export_files, write_export_files
from meterhouse.sources.export_lines import parse_lines
from meterhouse.star.refresh import BRIDGE, FACT, Star
from meterhouse.warehouse import compaction
from meterhouse.warehouse.dated_tables import days_in
from meterhouse.warehouse.stage import LandingZone, from_tag_arrays
from meterhouse.warehouse.store import RECORDS, TAGS, UsageStore
from tests.builders import charge, csv_file, march, record_line, rows
from tests.test_physical_plans import get_physical_plan

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class WritePlan(NamedTuple):
    path: str
    shuffles: bool
    sorts: bool
    scans: int


@pytest.fixture
def writes(monkeypatch):
    """Record each Parquet write. Partitioned writes sort unless concurrent writers are enabled."""
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        operators = re.findall(
            r"^\(\d+\) (\w+)", get_physical_plan(writer._df), re.MULTILINE
        )
        has_implicit_sort = (
            bool(options.get("partitionBy"))
            and writer._spark.conf.get(MAX_FILE_WRITERS_CONF) == "0"
        )
        has_sort = "Sort" in operators or has_implicit_sort
        write_plans.append(
            WritePlan(path, "Exchange" in operators, has_sort, operators.count("Scan"))
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return write_plans


def assert_written_without_shuffle_or_sort(writes, *tables):
    for table in tables:
        shuffle_sort_flags = {
            (w.shuffles, w.sorts) for w in writes if f"table={table}" in w.path
        }
        assert shuffle_sort_flags == {(False, False)}, table


def history(make, days):
    return make.history(
        *(charge(usage_date=march(d), tags={"a": "x", "b": ""}) for d in days)
    )


@pytest.fixture
def store(spark, make, folder):
    store = UsageStore(spark, f"{folder}/store")
    store.import_history(*history(make, range(-2, 6)))
    return store


def test_history_import_partitions_by_month_without_shuffle_or_sort(
    spark, make, folder, writes
):
    records, tags = history(make, [3, -40, 0, 1, -41, -2, 2])
    store = UsageStore(spark, folder)
    store.import_history(records.coalesce(1), tags)
    assert_written_without_shuffle_or_sort(writes, RECORDS)
    assert rows(store.records(), *records.columns) == rows(records)
    assert [store.read(RECORDS, f).count() for f in store.months(RECORDS).values()] == [
        2,
        2,
        3,
    ]


def test_overlapping_unsorted_writes_restore_config_on_last_exit(spark):
    first = unsorted_writes(spark)
    second = unsorted_writes(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(MAX_FILE_WRITERS_CONF) != "0"
    assert spark.conf.get(MAX_FILE_WRITERS_CONF) == "0"


@pytest.mark.parametrize("files_needed", [1, 4])
def test_compaction_rebuilds_month_in_date_order_without_shuffle(
    spark, make, folder, writes, monkeypatch, files_needed
):
    monkeypatch.setattr(compaction, "SORTED_ROWS", 30)
    records, tags = history(make, [9, 2, 5, 5, 5, 1, 5, 30, 5, 7] * 12)
    store = UsageStore(spark, folder)
    store.import_history(records.repartition(6), tags)
    target_bytes = (
        store.files.size(store.path(*store.folders(RECORDS))).bytes // files_needed + 1
    )
    writes.clear()
    assert compaction.compact(store, target_bytes)[0].before.action == "rebuild"

    assert writes and not any(write.shuffles for write in writes)
    assert rows(store.records(), *records.columns) == rows(records)
    for partition in store.folders(RECORDS):
        for file in Path(store.path(partition)).glob("*.parquet"):
            days = pq.ParquetFile(file).read(["usage_date"])[0].to_pylist()
            assert days == sorted(days)
            assert (
                days_in(partition).first
                <= days[0]
                <= days[-1]
                <= days_in(partition).last
            )
    assert {
        month.before.action for month in compaction.compact(store, target_bytes)
    } == {"skip"}


def read_days_in_file_order(store):
    """Return the usage dates in the store's only record file, in physical row order."""
    (file,) = Path(store.path(*store.folders(RECORDS))).glob("*.parquet")
    return pq.ParquetFile(file).read(["usage_date"])[0].to_pylist()


def test_compaction_rebuilds_month_of_tags_in_one_scan(
    spark, make, folder, writes, monkeypatch
):
    monkeypatch.setattr(compaction, "SORTED_ROWS", 3)
    edge_case_tags = [
        ("r0", "a", "x"),
        ("r0", "a", "x"),
        (None, "a", ""),
        ("r1", None, None),
    ]
    store = UsageStore(spark, folder)
    tags = make.table(
        store.schemas[TAGS],
        [(*t, march(d)) for d in (9, 2, 31, 5) for t in edge_case_tags],
    )
    store.replace_days([DateRange(march(1), march(31))], {TAGS: tags.repartition(3)})
    writes.clear()
    (month,) = compaction.compact(store)

    assert (month.before.action, month.after.files) == ("rebuild", 1)
    assert [(w.scans, w.shuffles, w.sorts) for w in writes] == [(1, False, False)]
    assert rows(store.tags()) == rows(tags)
    assert store.tags(DateRange(march(3), march(9))).count() == 2 * len(edge_case_tags)


def test_compaction_copies_presorted_days_in_one_scan(
    spark, make, folder, writes, monkeypatch
):
    monkeypatch.setattr(compaction, "SORTED_ROWS", 3)
    records, tags = history(make, sorted([*range(1, 13)] * 2))
    store = UsageStore(spark, f"{folder}/100% a store")
    store.import_history(records.coalesce(1), tags)
    store.stage.add(from_tag_arrays(make.stage(charge(usage_date=march(12)))))
    store.commit([DateRange(march(12), march(13))], "test")
    before = rows(store.records())
    writes.clear()
    compaction.compact(store)

    assert [(w.scans, w.sorts) for w in writes if f"table={RECORDS}" in w.path] == [
        (2, False)
    ]
    assert rows(store.records()) == before
    assert read_days_in_file_order(store) == sorted(read_days_in_file_order(store))


def test_reading_sorted_file_in_splits_preserves_order(spark, make, folder, setting):
    records, tags = history(make, sorted([*range(1, 13)] * 50))
    store = UsageStore(spark, folder)
    store.import_history(records.coalesce(1), tags)
    (file,) = Path(store.path(*store.folders(RECORDS))).glob("*.parquet")
    pq.write_table(
        pq.ParquetFile(file).read(), f"{folder}/split.parquet", row_group_size=70
    )
    setting("spark.sql.files.maxPartitionBytes", 5000)
    split_df = spark.read.parquet(f"{folder}/split.parquet")

    coalesced_df = compaction._read_scan_group(
        split_df, compaction._days(split_df)
    ).coalesce(1)
    assert split_df.rdd.getNumPartitions() > 3
    assert [
        row.usage_date for row in coalesced_df.collect()
    ] == read_days_in_file_order(store)


def test_compaction_distinguishes_same_named_files_in_different_partitions(
    spark, make, folder
):
    records, tags = history(make, [1, *[9] * 20, 8])
    store = UsageStore(spark, folder)
    store.import_history(records.coalesce(1), tags)
    store.purge(DateRange(march(4), march(5)))
    march_1, march_8, _ = compaction._days(store.records())
    assert march_1.file_names == march_8.file_names
    assert not march_8.follows(march_1)

    compaction.compact(store)
    assert read_days_in_file_order(store) == [march(day) for day in (1, 8, *[9] * 20)]


def test_compaction_collects_daily_stats_for_multiple_months_in_one_scan(
    spark, make, folder, monkeypatch
):
    records, tags = history(make, [3, -40, 0, 1, -41, -2, 2, -35, -9])
    records_with_null_id = records.replace("r0", None, "record_id")
    store = UsageStore(spark, folder)
    store.import_history(
        frames.union_all([records, records, records_with_null_id]), tags
    )
    before = rows(store.records()), rows(store.tags())
    scans = []
    original_collect = type(records).collect
    monkeypatch.setattr(
        type(records), "collect", lambda df: scans.append(df) or original_collect(df)
    )
    report = [month for month in compaction.compact(store) if month.table == RECORDS]

    assert [(month.before.action, month.after.files) for month in report] == [
        ("rebuild", 1)
    ] * 3
    assert len(scans) == 1
    assert (rows(store.records()), rows(store.tags())) == before
    for month in report:
        days = [row.usage_date for row in store.read(RECORDS, month.folders).collect()]
        assert days == sorted(days) and {day.month for day in days} == {
            month.month.month
        }


def test_landing_zone_writes_parsed_exports_without_shuffle_or_sort(
    make, store, writes
):
    lines = make.lines(
        csv_file(record_line(), "too,short", record_line()), csv_file(record_line())
    )
    parsed = parse_lines(lines.coalesce(1)).withColumnRenamed("export_id", "source_id")
    assert LandingZone(store.stage).add(parsed) == {1: (2, 1), 2: (1, 0)}
    assert [(write.shuffles, write.sorts) for write in writes] == [(False, False)]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_reads_many_multiline_records_without_shuffling_text(
    spark, make, folder, setting, writes, compression
):
    setting("spark.sql.autoBroadcastJoinThreshold", 2000)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    records = [f'{n},"a\nb\nc"' if n % 3 else f"{n},plain" for n in range(200)]
    lines = make.lines(["period", "h1,h2", *records])
    write_export_files(
        lines, f"{folder}/files", lines_per_volume=80, compression=compression
    )
    body = read_export_files(spark, f"{folder}/files").body
    assert [text for _, text in rows(body, "line_no", "line_text")] == records
    assert writes and not any(write.shuffles for write in writes)


def test_star_schema_is_written_unsorted_and_all_tables_use_zstd(
    spark, store, folder, writes
):
    Star(spark, f"{folder}/star").refresh_from(store)
    assert_written_without_shuffle_or_sort(writes, FACT, BRIDGE)
    footers = [pq.read_metadata(file) for file in Path(folder).rglob("*.parquet")]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


def test_refresh_collects_dates_locations_and_meters_in_one_scan(
    spark, store, folder, writes
):
    Star(spark, f"{folder}/star").refresh_from(store)
    tag_scans, record_scans = sorted(
        w.scans for w in writes if "table=sightings" in w.path
    )
    assert (tag_scans, record_scans) == (1, 2)


def test_large_dimension_is_joined_to_materialized_aggregates(store, no_broadcasts):
    report = UsageModel.of_store(store.records(), store.tags()).summarize(
        "department_name"
    )
    assert not set(report.inputFiles()) & set(store.records().inputFiles())
    assert rows(report) == [("", 8, 8, 8, 1)]


def test_restored_exports_are_compressed(spark, make, folder, monkeypatch):
    lines = csv_file(*(record_line(cost=n) for n in range(100)))
    make.lines(lines).write.parquet(f"{folder}/export_lines.parquet")
    monkeypatch.setattr(plans, "new_folder", lambda _, purpose: f"{folder}/{purpose}")
    assert rows(plans.stage_usage_files(spark, folder), "cost") == [
        (n,) for n in range(100)
    ]
    restored_bytes = sum(
        path.stat().st_size for path in Path(folder, "exports").rglob("part-*")
    )
    assert 0 < restored_bytes < sum(map(len, lines)) / 4


def get_record_shuffle_partition_counts(df):
    """Return the partition counts of shuffles on record_id that AQE cannot coalesce."""
    pattern = r"hashpartitioning\(record_id#\d+, (\d+)\), REPARTITION_BY_NUM"
    return set(map(int, re.findall(pattern, get_physical_plan(df))))


def test_tag_slicer_partitions_scale_with_tag_count(spark, make, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 2)
    count = spark.sparkContext.defaultParallelism + 3
    slicer = UsageModel.of_store(*history(make, [1] * count)).tag_slicer()
    assert get_record_shuffle_partition_counts(slicer) == {count}
    assert rows(slicer) == [("a", "x", count, count), ("b", "", count, count)]


def test_commit_does_not_sort_new_or_retained_rows(make, store, writes):
    store.stage.add(from_tag_arrays(make.stage(charge(usage_date=march(2)))))
    assert store.commit([DateRange(march(0), march(3))], "test") == 1
    assert_written_without_shuffle_or_sort(writes, RECORDS, TAGS)
    assert rows(store.records(), "usage_date") == [
        (march(day),) for day in (-2, -1, 2, 4, 5)
    ]


def test_cost_by_merged_tag_partitions_scale_with_tag_count(spark, make, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 2)
    count = spark.sparkContext.defaultParallelism + 3
    merged = cost_by_merged_tag(*history(make, [1] * count))
    assert get_record_shuffle_partition_counts(merged) == {count}
    assert rows(merged, "merged_name", "merged_records") == [("a", count), ("b", count)]


def test_control_totals_do_not_shuffle_cost_by_record_id(spark, make, folder):
    store = UsageStore(spark, folder)
    tagged = charge(cost=2, tags={"a": "", "b": ""})
    untagged = charge(cost=3, usage_date=march(2))
    store.import_history(*make.history(tagged, tagged, untagged))
    totals = store.totals("usage_date")
    shuffle_inputs = re.findall(
        r"Input (.*)\nArguments: hashpartitioning\(record_id", get_physical_plan(totals)
    )
    assert shuffle_inputs and not any("cost" in columns for columns in shuffle_inputs)
    assert rows(totals) == [(march(1), 2, 4, 2, 4), (march(2), 1, 3, 1, 0)]


def test_purge_and_subsequent_refresh_do_not_sort_charges(spark, store, folder, writes):
    store.purge(DateRange(march(0), march(3)))
    star = Star(spark, f"{folder}/star")
    star.refresh_from(store)
    assert_written_without_shuffle_or_sort(writes, RECORDS, TAGS, FACT, BRIDGE)
    assert rows(star.read(FACT), "usage_date") == [
        (march(day),) for day in (-2, -1, 4, 5)
    ]


def test_resumed_load_does_not_shuffle_or_sort_charges(make, store, writes):
    store.stage.add(
        from_tag_arrays(make.stage(*(charge(usage_date=march(d)) for d in (2, 3))))
    )
    service = make.service(
        (3, 1, 200, csv_file(*[record_line(usage_date=march(3))] * 2))
    )
    assert (
        resume_load(service, store.folder, DateRange(march(2), march(4))).committed == 3
    )
    assert {(write.shuffles, write.sorts) for write in writes} == {(False, False)}
