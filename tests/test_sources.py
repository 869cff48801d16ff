"""Tests for reading CSV exports from lines, files and the billing service.

The malformed lines in this module are synthetic test data.
"""

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from meterhouse.dates import DateRange
from meterhouse.operators.cleanse import ZERO_GUID
from meterhouse.runtime.scratch import scratch_table
from meterhouse.sources import export_files
from meterhouse.sources.billing_service import RetryPolicy, count_lines_by_source
from meterhouse.sources.export_files import read_export_files, write_export_files
from meterhouse.sources.export_lines import parse_lines
from tests.builders import HEADER, csv_file, guid, record_line, rows

RESOURCE_PATH = "/subscriptions/g/resourceGroups/r/providers/V.Disk/items/f1"
MALFORMED_CSV = csv_file(record_line(), "upstream timed out")


def test_parses_all_supported_value_formats(make):
    cases = [
        ("usage_date", "3/7/2024 1:30:00 PM", date(2024, 3, 7)),
        ("usage_date", "2024-02-29T23:59:59Z", date(2024, 2, 29)),
        ("cost", "-1E-05", Decimal("-0.00001")),
        ("cost", "+.5", Decimal("0.5")),
        ("cost", "5.", Decimal(5)),
        ("cost", "0.00000000000000000000005", Decimal("1e-22")),
        ("cost", "0e999", Decimal(0)),
        ("cost", "7e-99999999999", Decimal(0)),
        ("account_id", "-2147483648", -(2**31)),
        ("subscription_id", "+5000000000", 5_000_000_000),
        ("charges_billed_separately", "TRUE", True),
        ("meter_id", guid(7).lower(), guid(7)),
        ("resource_guid", "", ZERO_GUID),
        ("additional_info", ' a,"b"\r\n\\c"" ', ' a,"b"\r\n\\c"" '),
        ("account_name", "🧪" * 50, "🧪" * 50),
    ]
    lines = make.lines(
        csv_file(*(record_line(**{name: text}) for name, text, _ in cases))
    )
    parsed = parse_lines(lines).orderBy("line_no").collect()
    assert [
        (row.reason, row[name]) for row, (name, _, _) in zip(parsed, cases, strict=True)
    ] == [(None, value) for _, _, value in cases]


def test_invalid_lines_get_first_matching_rejection_reason(make):
    invalid_values = {
        "usage_date": [
            "2024-02-30",
            "2024-3-1",
            "13/1/2024",
            "2024-03-01 ",
            "0000-01-01",
            "",
        ],
        "cost": ["1 EUR", " 1", "NaN", "1e", ".", "", "1\n", "١"],
        "account_id": ["2147483648", "1.0", "1 "],
        "subscription_id": ["9223372036854775808"],
        "charges_billed_separately": ["yes", "1"],
        "meter_id": ["", guid(1)[1:]],
        "resource_guid": ["0"],
    }
    expected = {
        record_line(**{name: text}, tags="{"): "type"
        for name, texts in invalid_values.items()
        for text in texts
    } | {
        record_line() + ",": "shape",
        record_line()[:-1]: "shape",
        record_line() + '"': "shape",
        record_line() + ',"': "shape",
        record_line() + '"a"b': "shape",
        " ": "shape",
        record_line(account_name="x" * 50 + " ", tags="{"): "limit",
        record_line(instance_id=RESOURCE_PATH.replace("V.Disk", "v" * 51)): "limit",
        record_line(cost="-1000000"): "limit",
        record_line(cost="999999.99999999999999999999995"): "limit",
        record_line(resource_rate="1e99999999999"): "limit",
        record_line(tags='{"a":[1]}'): "tags",
        record_line(cost="999999.9999999999999999999999"): None,
    }
    parsed_df = parse_lines(make.lines(csv_file(*expected)))
    assert dict(rows(parsed_df, "line_text", "reason")) == expected


def test_fields_are_mapped_by_header_name(make):
    reordered = ["Note", *reversed(HEADER)]
    invalid_header = [name.lower() if name == "Cost" else name for name in HEADER]
    with_crlf = csv_file(
        record_line(reordered, cost=7, instance_id=RESOURCE_PATH), "", header=reordered
    )
    lines = make.lines(
        [f"{line}\r" for line in with_crlf],
        csv_file(record_line(invalid_header), header=invalid_header),
        csv_file(record_line()),
    ).where("file_id != 3 OR line_no != 2")
    assert rows(
        parse_lines(lines), "file_id", "reason", "cost", "consumed_service"
    ) == [
        (1, None, 7, "V.Disk"),
        (2, "header", None, ""),
        (3, "header", None, ""),
    ]


@pytest.mark.parametrize("split_bytes", [23, 700])
def test_export_files_round_trip_across_split_boundaries(
    spark, make, folder, setting, monkeypatch, split_bytes
):
    rng = random.Random(3)
    long_cell = '"long\n' + "z" * 60 + '\nend"'
    cells = ["plain", '"a\nb"', '"\n\n"', '"x""\n""y"', '"é,🧪"', long_cell, ""]
    body = [
        ",".join(rng.choices(cells, k=3)) + rng.choice(["", "\r"]) for _ in range(30)
    ]
    files = [
        ['period 3.5" disks', "a,b,c", *body],
        ["period", 'a,b,c,d"', *reversed(body)],
    ]
    files.append(['"period', 'a,"b\n\n""x",c\r', *body[:5]])
    write_export_files(
        make.lines(*files).repartition(5), f"{folder}/files", lines_per_volume=20
    )

    def scan_in_small_splits(text_df):
        setting("spark.sql.files.maxPartitionBytes", split_bytes)
        scanned_df = scratch_table(text_df)
        setting("spark.sql.files.maxPartitionBytes", "128MB")
        return scanned_df

    monkeypatch.setattr(export_files, "scratch_table", scan_in_small_splits)
    body, headers = read_export_files(spark, f"{folder}/files")
    actual = rows(headers.union(body), "file_id", "line_no", "export_id", "line_text")
    assert [(export_id, text) for _, _, export_id, text in actual] == [
        (export_id, line)
        for export_id, lines in enumerate(files, start=1)
        for line in lines
    ]


@pytest.mark.parametrize(
    "lines",
    [
        ['x,"never closed', "a", "b,c"],
        ['x,"closed', "a", 'into",too,many,cells'],
        ['x,5" disk', "a,b", 'x,3" disk'],
        ['x,"open', 'a,"b"', 'end"'],
    ],
)
def test_malformed_quoting_does_not_merge_or_drop_lines(spark, folder, lines):
    Path(folder, "usage.csv").write_text(
        "\n".join(["period", "h1,h2", *lines]), "utf-8-sig"
    )
    body = read_export_files(spark, folder).body
    assert rows(body, "line_no", "line_text") == list(enumerate(lines, start=3))


def test_retry_policy_determines_monthly_fetch_outcomes(make):
    def make_valid_csv(month):
        out_of_month_line = record_line(usage_date="1/1/2020")
        return csv_file(record_line(usage_date=date(2024, month, 5)), out_of_month_line)

    service = make.service(
        (1, 1, None, []),
        (1, 2, 200, MALFORMED_CSV),
        (1, 3, 200, make_valid_csv(1)),
        (2, 1, 401, []),
        (2, 2, 200, make_valid_csv(2)),
        (3, 1, 500, []),
        (4, 1, 503, []),
        (4, 2, 500, []),
        (4, 3, 200, MALFORMED_CSV),
        (4, 4, 200, make_valid_csv(4)),
        (5, 1, 200, []),
    )

    def fetch_outcomes(policy):
        date_range = DateRange.parse("2024-01-01..2024-05-31")
        months, charges = replace(service, policy=policy).fetch(date_range)
        assert charges.count() == sum(month.charges for month in months)
        return [f"{m.outcome} {m.attempts} {m.charges}" for m in months]

    expected = ["ok 3 1", "refused 1 0", "not_found 2 0", "exhausted 3 0", "ok 1 0"]
    assert fetch_outcomes(RetryPolicy()) == expected
    assert fetch_outcomes(RetryPolicy(max_attempts=4))[3] == "ok 4 1"


def test_download_stops_parsing_after_first_valid_export(make):
    valid_csv = csv_file(record_line())
    sources_per_attempt = []

    def record_sources(parsed_df):
        sources_per_attempt.append(rows(parsed_df.select("source_id").distinct()))
        return count_lines_by_source(parsed_df)

    service = make.service(
        (3, 1, 200, MALFORMED_CSV), (3, 2, 200, valid_csv), (3, 3, 200, valid_csv)
    )
    (month,) = service.download(
        DateRange.parse("2024-03-01..2024-03-31"), record_sources
    )
    assert (month.export_id, sources_per_attempt) == (2, [[(1,)], [(2,)]])
