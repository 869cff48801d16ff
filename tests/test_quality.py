"""Tests for data quality checks, covering violations that never occur in clean tables."""

from meterhouse.quality import exports, integrity, records
from meterhouse.warehouse.table_set import TableSet
from tests.builders import HEADER, charge, csv_file, march, record_line, rows


def test_duplicate_keys_are_counted_and_written_with_conflicting_rows(
    spark, make, folder
):
    stored_df, tags = make.history(
        charge(meter_category="a:b", tags={"Env": "x", "env ": "y", "a:b": "c"}),
        charge(meter_category="A", meter_subcategory="b:", tags={"a": "b:c"}),
    )
    duplicated_df = stored_df.union(stored_df.where("record_id = 'r1'"))
    assert rows(integrity.build_unique_key_report(duplicated_df, tags, folder)) == [
        ("meter", 2, 1, 1),
        ("org", 1, 1, 0),
        ("record", 3, 2, 1),
        ("record_tag", 4, 3, 1),
        ("tag", 4, 3, 1),
    ]
    findings = TableSet(spark, folder, integrity.FINDINGS_SCHEMAS).read(
        integrity.DUPLICATE_KEYS_TABLE
    )
    assert findings.count() == 8
    assert rows(findings.where("key_name = 'tag'"), "key", "member") == [
        ("a:b:c", '{"tag_name":"a","tag_value":"b:c"}'),
        ("a:b:c", '{"tag_name":"a:b","tag_value":"c"}'),
    ]


def test_orphan_check_ignores_case_and_includes_tags_without_a_record(make):
    stored_df, tags = make.history(
        charge(usage_location="Here"), charge(tags={"a": "", "b": ""})
    )
    feed = make.feed(
        charge(usage_location="HERE ", meter_name=None), charge(usage_location=None)
    )
    orphans = integrity.find_orphaned_references(
        stored_df.where("record_id = 'r0'"), tags, feed
    )
    assert rows(orphans) == [("location", "", 1), ("record", "r1", 2)]


def test_stage_diff_matches_duplicate_rows_one_to_one(make):
    later_charge = charge(usage_date=march(9))
    stored_df = make.records(
        charge(), charge(), charge(product="p", cost=5), later_charge
    )
    staged_df = make.stage(charge(), charge(), charge(), charge(product="P", cost=5))
    assert rows(records.diff_stage_against_store(stored_df, staged_df)) == [
        (march(1), 3, 4, 2, 2, 1, 1, False)
    ]


def test_detects_header_drift_in_malformed_files(make):
    drifted_header = [
        *(name for name in HEADER if name != "Cost"),
        "cost",
        'a,"b"',
        "cost",
    ]
    lines = make.lines(
        csv_file(record_line(), "\r", header=drifted_header), ["only a preamble"]
    )
    assert rows(exports.detect_header_drift(lines)) == [
        (1, 1, 42, "Cost", 'a,"b",cost', False, 1),
        (2, 2, 0, ",".join(sorted(HEADER)), "", False, 0),
    ]
