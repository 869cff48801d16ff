"""Tests for how streaming jobs handle late data, failures and replays."""

import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from meterhouse.dates import ALL_TIME
from meterhouse.streaming.directory import LatestNamesJob, NewResourcesJob
from meterhouse.streaming.export_watcher import ExportWatcher
from meterhouse.streaming.restated_totals import SubscriptionCost, TagCost
from meterhouse.streaming.validation import FeedValidator
from meterhouse.warehouse.compaction import MAX_APPENDED_FOLDERS
from meterhouse.warehouse.store import UsageStore
from tests.builders import HEADER, charge, csv_file, guid, march, record_line, rows


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_newer_batch_overwrites_its_date_range_in_any_arrival_order(
    make, folder, order
):
    batches = make.batches((1, 1, 3, 1), (2, 2, 3, 2), (3, 1, 1, 3))
    micro_batches = [
        [
            charge(batch_id=1, usage_date=march(n), cost=n, tags='{"Env":"a"}')
            for n in (1, 2, 3)
        ],
        [
            charge(batch_id=2, usage_date=march(2), cost=9),
            charge(batch_id=3, usage_date=march(5)),
        ],
        [
            charge(
                batch_id=1, usage_date=march(1), cost=4, tags='{"env":"A","link:b":""}'
            )
        ],
    ]
    jobs = SubscriptionCost(batches, f"{folder}/cost"), TagCost(
        batches, f"{folder}/tags"
    )
    for micro_batch_id, index in enumerate(order):
        for job in jobs:
            job.apply_once(make.feed(*micro_batches[index]), micro_batch_id)

    assert rows(jobs[0].current(), "usage_date", "batch_id", "records", "cost") == [
        (march(1), 1, 2, 5),
        (march(2), 2, 1, 9),
    ]
    assert rows(jobs[1].current()) == [(march(1), "env", "a", 2, 5)]


@pytest.mark.parametrize("fails_after_publishing", [False, True])
def test_failed_micro_batch_is_applied_exactly_once(
    spark, make, folder, fails_after_publishing
):
    class FailingValidator(FeedValidator):
        def apply(self, batch_df, metadata):
            if fails_after_publishing:
                super().apply(batch_df, metadata)
            raise OSError("made-up failure")

    batches = make.batches((1, 1, 1, 1))
    inbox = f"{folder}/inbox"
    stage = f"{folder}/store/stage"
    make.feed(charge(), charge(), charge(tags="[]")).write.parquet(f"{inbox}/first")
    with pytest.raises(StreamingQueryException, match="made-up"):
        FailingValidator(batches, stage).start(inbox).awaitTermination()

    job = FeedValidator(batches, stage)
    job.start(inbox).awaitTermination()
    assert rows(job.routes()) == [(1, "bad_tags", 1, 1), (1, "staged", 2, 2)]
    assert UsageStore(spark, f"{folder}/store").commit([ALL_TIME], "test") == 2


def test_late_or_blank_name_does_not_overwrite_latest_name(spark, make, folder):
    job = LatestNamesJob(spark, folder)
    job.start_from(make.records(charge(usage_date=march(5), account_name="Stored")))
    late = charge(account_name="Earlier")
    blank = charge(usage_date=march(9), account_name=" ")
    job.apply_once(make.feed(late, blank, charge(department_name="New ")), 0)
    assert rows(job.current()) == [
        ("account", "1", "stored", march(5)),
        ("department", "1", "new", march(1)),
    ]


def test_new_resource_is_emitted_once_per_subscription(spark, make, folder):
    job = NewResourcesJob(spark, folder)
    job.start_from(make.records(charge(instance_id="a/Old")))
    job.apply_once(
        make.feed(charge(instance_id="A/OLD"), charge(instance_id="a/new")), 0
    )
    moved = charge(instance_id="a/old", subscription_guid=guid(2))
    job.apply_once(
        make.feed(charge(instance_id="A/New "), charge(instance_id=None), moved), 1
    )
    assert rows(job.announced()) == [
        (guid(1), "a/new", "new"),
        (guid(2), "a/old", "old"),
    ]


def test_appended_folders_are_compacted(spark, make, folder):
    job = NewResourcesJob(spark, folder)
    for micro_batch_id in range(MAX_APPENDED_FOLDERS + 2):
        job.apply_once(
            make.feed(charge(instance_id=f"r{micro_batch_id}")), micro_batch_id
        )
    assert job.announced().count() == MAX_APPENDED_FOLDERS + 2
    assert max(map(len, job.tables.version.folders.values())) <= 3


def write_export_to_inbox(folder, export_id, lines):
    staging_dir = Path(folder, f"export_id={export_id}")
    staging_dir.mkdir()
    (staging_dir / "usage.csv").write_text("\n".join(lines), "utf-8")
    Path(folder, "inbox").mkdir(exist_ok=True)
    staging_dir.rename(Path(folder, "inbox", staging_dir.name))


def wait_until(query, condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert not query.awaitTermination(1) and time.monotonic() < deadline


def test_exports_are_ingested_whether_listed_before_or_after_arrival(
    spark, make, folder
):
    export_rows, store_dir = [], f"{folder}/store"

    def make_watcher():
        return ExportWatcher(
            spark, lambda: make.table("billing_exports", export_rows), store_dir
        )

    def count_commits():
        return UsageStore(spark, store_dir).version.number

    header = ["a\nnote", *HEADER]
    long_record = record_line(
        header, cost=3, usage_date=march(0), additional_info="x\n" * 66_000
    )
    write_export_to_inbox(folder, 1, csv_file(record_line(cost=1)))
    write_export_to_inbox(folder, 3, csv_file(long_record, header=header))
    query = make_watcher().start(f"{folder}/inbox", every="200 milliseconds")
    try:
        wait_until(query, lambda: query.lastProgress)
        export_rows.append((1, march(1), 1, 200))
        wait_until(query, lambda: count_commits() == 1)
        export_rows.append((2, march(1), 2, 200))
        write_export_to_inbox(folder, 2, csv_file(record_line(cost=2)))
        wait_until(query, lambda: count_commits() == 2)
    finally:
        query.stop()

    export_rows.append((3, date(2024, 2, 1), 1, 200))
    for _ in range(2):
        make_watcher().start(f"{folder}/inbox").awaitTermination()
        assert rows(UsageStore(spark, store_dir).records(), "source_id", "cost") == [
            (2, 2),
            (3, 3),
        ]
        assert count_commits() == 3


def test_latest_valid_attempt_is_not_overwritten_by_stale_or_malformed_exports(
    make, folder
):
    exports = make.table("billing_exports", [(n, march(1), n, 200) for n in (1, 2, 3)])
    files = {
        2: csv_file(record_line(cost=2)),
        1: csv_file(record_line(cost=1)),
        3: csv_file(record_line(cost=3), "made-up damage"),
    }
    for export_ids in ([2], [1, 3]):
        for export_id in export_ids:
            write_export_to_inbox(folder, export_id, files[export_id])
        watcher = ExportWatcher(make.spark, lambda: exports, f"{folder}/store")
        watcher.start(f"{folder}/inbox").awaitTermination()
        assert rows(watcher.tables.records(), "source_id", "cost") == [(2, 2)]
