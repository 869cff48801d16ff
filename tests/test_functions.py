"""Tests for column expressions against Python reference implementations and known values."""

import csv
import hashlib
import itertools
import json
import uuid
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterhouse.functions import calendar, keys, money, spelling, tags, text
from meterhouse.functions.csv import cell_texts, has_width, split_cells
from tests.builders import guid


@pytest.fixture
def evaluate(make):
    """Return a helper that applies a column function to values and maps each to its result."""

    def apply_to_values(column_fn, values, sql_type="string"):
        df = make.table(f"x {sql_type}", zip(values))
        return dict(df.select("x", column_fn(F.col("x"))).collect())

    return apply_to_values


def md5_guid(raw: bytes) -> str:
    return str(uuid.UUID(bytes_le=hashlib.md5(raw).digest())).upper()


def test_fold_only_lowercases_and_trims_trailing_spaces(evaluate):
    expected = {"ÎleBrume  ": "îlebrume", " A": " a", "a\t": "a\t", "   ": ""}
    assert evaluate(text.fold, expected) == expected


def test_parses_resource_path(evaluate):
    expected = {
        "/subscriptions/g/resourceGroups/r/providers/V.Disk/items/f1": (
            "V.Disk",
            "f1",
            True,
        ),
        "/SUBSCRIPTIONS/g/resourceGroups/r/providers/V.Web": ("V.Web", "V.Web", False),
        "/subscriptions/g/resourceGroups/r": ("", "r", False),
        "/tenants/g/resourceGroups/r/providers/V.Disk/items/f1": ("", "f1", False),
        "vm1": ("", "vm1", False),
        "a/b/": ("", "", False),
        "": ("", "", False),
    }

    def parse_path(path):
        return F.struct(
            text.provider(path), text.resource_name(path), text.is_full_path(path)
        )

    assert evaluate(parse_path, expected) == expected


def test_keys_are_hashes_of_normalized_parts(spark):
    keys_df = spark.range(1).select(
        keys.meter_key(F.lit("A "), F.lit("b"), F.lit("C")),
        keys.resource_group_key(
            F.lit(-1), F.lit(10), F.lit(guid(1).lower()), F.lit("RG-Büro")
        ),
        keys.tag_key(F.lit("用途"), F.lit("Test 🧪 ")),
    )
    assert keys_df.first() == (
        "088FCC02-8A39-314F-13B5-54E8105EBE4C",
        md5_guid(f"-1:10:{guid(1)}:rg-büro".encode()),
        md5_guid("用途:test 🧪".encode("utf-16-le")),
    )


def test_row_digest_avoids_concatenation_collisions(make):
    pairs = [("a", "bc"), ("ab", "c"), (None, "a"), ("a", None), ("", "a"), ("a", "bc")]
    digests = make.table("a string, b string", pairs).select(
        keys.row_digest(["a", "b"])
    )
    assert digests.distinct().count() == 5


def test_weeks_start_on_sunday_and_reset_each_year(evaluate):
    expected, week = {}, 0
    for day in (date(1999, 1, 1) + timedelta(n) for n in range(30 * 366)):
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        expected[day] = f"{day.year} W{week:02d}"
    assert expected[date(2000, 12, 31)] == "2000 W54"
    assert evaluate(calendar.year_week, expected, "date") == expected


def test_cost_arithmetic_preserves_decimal_precision(evaluate):
    cost = Decimal("123456789.0000000000000000000001")

    def apply_arithmetic(x):
        delta = F.lit(Decimal("3e-22"))
        return F.struct(
            money.total(x, delta),
            money.subtract_costs(x, delta),
            money.multiply_cost(x, 3),
        )

    assert evaluate(apply_arithmetic, [cost], money.COST_SUM_TYPE)[cost] == (
        Decimal("123456789.0000000000000000000004"),
        Decimal("123456788.9999999999999999999998"),
        Decimal("370370367.0000000000000000000003"),
    )


def test_amounts_are_formatted_as_fixed_point(evaluate):
    cases = {
        "0": "0.00",
        "1234.5": "1234.50",
        "-0.125": "-0.13",
        "-0.004": "0.00",
        "0.005": "0.01",
    }
    expected = {Decimal(amount): formatted for amount, formatted in cases.items()}
    assert (
        evaluate(lambda x: money.format_amount(x, 2), expected, money.COST_SUM_TYPE)
        == expected
    )


def test_detects_hidden_and_link_tags(evaluate):
    expected = {
        "Hidden-a": (False, ""),
        "LINK:/Res/A ": (False, "/res/a"),
        "hidden-link:b\nc": (False, "b\nc"),
        "hidden": (True, ""),
        "linked": (True, ""),
        " link:a": (True, ""),
    }
    actual = evaluate(
        lambda x: F.struct(tags.is_visible(x), tags.linked_resource_id(x)), expected
    )
    assert actual == expected


def test_tag_parsing_preserves_value_formatting(evaluate):
    expected = {
        None: [],
        " \n": [],
        "{ }": [],
        '{"a":1.50,"b":1E3}': [("a", "1.50"), ("b", "1E3")],
        '{"c":-0,"d":true}': [("c", "-0"), ("d", "true")],
        '{"b" : null,\n"A ":" x "}\n': [("b", ""), ("A ", " x ")],
        r'{"q\"":":1,\\","é":"🧪"}': [('q"', ":1,\\"), ("é", "🧪")],
        json.dumps({"é\t": "🧪"}, ensure_ascii=True): [("é\t", "🧪")],
        '{"at":"2024-01-01T00:00:00Z","":"null"}': [
            ("at", "2024-01-01T00:00:00Z"),
            ("", "null"),
        ],
    }
    assert evaluate(tags.object_entries, expected) == expected


def test_parses_staged_tag_arrays(evaluate):
    expected = {
        "": [],
        "[]": [],
        '[{"name":"a","value":2.50},{"value":false,"name":"B"}]': [
            ("a", "2.50"),
            ("B", "false"),
        ],
    }
    assert evaluate(tags.array_entries, expected) == expected


def test_classifies_tag_validation_errors(evaluate):
    # Synthetic, intentionally malformed JSON.
    malformed_json = [
        "{bad",
        "[1]",
        '"a"',
        "null",
        "{'a':'b'}",
        '{"a":1,}',
        '{"a":01}',
        '{"a":NaN}',
        '{"a":"line\nfeed"}',
        '{"a":"\\x"}',
        '{"a":1} x',
        '{"a":[1]} x',
        '{"a":[1]}]',
        '{"a":[1]},{"end":"x"}',
        '{"a":[1,]}',
    ]
    expected = dict.fromkeys(malformed_json, "syntax") | {
        '{"a":{"b":1},"A":2}': "nested",
        '{"a":[],"a":2}': "nested",
        '{"a":"1","A ":"2"}': "repeated_name",
        '{"a":"1","a":"1"}': "repeated_name",
        json.dumps({"n" * 443: ""}): "too_long",
        json.dumps({"n": "🧪" * 257}): "too_long",
        json.dumps({"n" * 442: "🧪" * 256}): None,
        json.dumps({f"n{number}": "\\" for number in range(5000)}): None,
    }
    assert (
        evaluate(lambda x: tags.tag_problem(x, tags.object_entries(x)), expected)
        == expected
    )


def parse_strict_csv_line(line):
    """Return a CSV line's cells if they round-trip under some valid quoting, otherwise None."""
    try:
        (cells,) = csv.reader([line], strict=True)
    except csv.Error:
        return None
    quoting_variants = [
        [
            '"' + cell.replace('"', '""') + '"',
            *([] if set(cell) & set('",\n') else [cell]),
        ]
        for cell in cells
    ]
    return (
        cells if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def test_csv_splitting_matches_strict_parser_on_all_short_lines(evaluate):
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a,"\n', repeat=n)
    ]

    def parse_if_well_formed(line):
        cells = cell_texts(line)
        return F.when(has_width(split_cells(line), F.size(cells)), cells)

    assert evaluate(parse_if_well_formed, lines) == {
        line: parse_strict_csv_line(line) for line in lines
    }


def test_csv_splitting_handles_very_large_cell(evaluate):
    line = 'a,"' + 'x""' * 200_000 + '"'
    assert evaluate(cell_texts, [line])[line] == ["a", 'x"' * 200_000]


def test_spelling_normalization_preserves_numbers(evaluate):
    expected = {
        " cost-center": "costcenter",
        "île brume": "ilebrume",
        "2.5": "2.5",
        "-1": "-1",
    }
    assert evaluate(spelling.plain, expected) == expected


def test_detects_typos_and_abbreviations(evaluate):
    expected = {
        "prod prd": True,
        "prod prdo": True,
        "prod live": False,
        "cc1021 cc1022": False,
    }

    def is_variant_pair(pair):
        return spelling.is_spelling_variant(
            F.split(pair, " ")[0], F.split(pair, " ")[1]
        )

    assert evaluate(is_variant_pair, expected) == expected
