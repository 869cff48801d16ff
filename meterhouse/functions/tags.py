"""JSON parsing, validation and visibility rules for resource tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.text import fold
from meterhouse.schema import TAG_ENTRIES_TYPE, TAG_NAME_WIDTH, TAG_VALUE_WIDTH

# Name prefixes of platform-internal tags and of tags that link to a resource.
HIDDEN_PREFIXES = ("hidden-", "link:")
LINK_PREFIXES = ("link:", "hidden-link:")

# Flat JSON objects can be validated with a regex. This is stricter than from_json, which accepts
# single quotes, nested values and trailing text.
_SPACE = r"[ \t\r\n]*"
_PLAIN_TEXT = r'[^"\\\x00-\x1f]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING = rf'"{_PLAIN_TEXT}(?:{_ESCAPE}{_PLAIN_TEXT})*+"'
_BARE_VALUE = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false"
_MEMBER = rf"{_SPACE}{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|{_BARE_VALUE}|null){_SPACE}"
_FLAT_OBJECT = rf"\A{_SPACE}\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}{_SPACE}\z"
_UP_TO_BARE_VALUE = rf"\G((?:{_STRING}|null|[\[\]{{}}:, \t\r\n])*+)({_BARE_VALUE})"
_MAY_HOLD_BARE_VALUE = rf":{_SPACE}[-0-9tf]"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_visible(tag_name: Column | str) -> Column:
    """Return whether the tag is shown in reports. Hidden tags are still stored."""
    return ~fold(tag_name).rlike(f"^(?:{'|'.join(HIDDEN_PREFIXES)})")


def linked_resource_id(tag_name: Column | str) -> Column:
    """Return the case-folded resource ID that a link tag references, or '' for other tags."""
    return F.regexp_extract(
        fold(tag_name), f"(?s)^(?:{'|'.join(LINK_PREFIXES)})(.*)", 1
    )


def object_entries(text: Column) -> Column:
    """Parse a flat JSON object into (name, value) entries, preserving source order.

    Null or blank input returns an empty array; any other input that is not a flat object returns
    null. Null values become '', and numbers and booleans keep their original text.
    """
    members = F.map_entries(F.from_json(_quote_bare_values(text), "map<string,string>"))
    entries = F.transform(
        members, lambda member: _tag_entry(member["key"], member["value"])
    )
    return F.when(text.rlike(_FLAT_OBJECT), entries).when(
        _is_blank(text), _empty_tag_entries()
    )


def array_entries(text: Column) -> Column:
    """Parse a JSON array of ``{"name": ..., "value": ...}``, returning null if it is malformed."""
    items = F.from_json(_quote_bare_values(text), TAG_ENTRIES_TYPE)
    entries = F.transform(items, lambda item: _tag_entry(item["name"], item["value"]))
    return F.when(_is_blank(text), _empty_tag_entries()).otherwise(entries)


def tag_problem(text: Column, entries: Column) -> Column:
    """Return the rejection reason for tag text, given its ``object_entries``, or null if valid.

    The reason is the first that applies of 'syntax', 'nested', 'repeated_name' and 'too_long'.
    """
    distinct_names = F.array_distinct(
        F.transform(entries, lambda entry: fold(entry["name"]))
    )
    too_long = F.exists(
        entries,
        lambda entry: (F.length(entry["name"]) > TAG_NAME_WIDTH)
        | (F.length(entry["value"]) > TAG_VALUE_WIDTH),
    )
    return (
        F.when(
            entries.isNull(),
            F.when(_is_json_object(text), "nested").otherwise("syntax"),
        )
        .when(F.size(distinct_names) < F.size(entries), "repeated_name")
        .when(too_long, "too_long")
    )


def _quote_bare_values(text: Column) -> Column:
    """Quote numbers and booleans so the JSON parser does not rewrite them, e.g. 1.50 as 1.5."""
    quoted = F.regexp_replace(text, _UP_TO_BARE_VALUE, '$1"$2"')
    return F.when(text.rlike(_MAY_HOLD_BARE_VALUE), quoted).otherwise(text)


def _is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object, nested to any depth.

    The parser ignores content after the first value. To detect it, the text is wrapped in an
    array, followed by a sentinel object containing the text's hash, which must parse intact.
    """
    digest = F.md5(text)
    wrapped_json = F.concat(F.lit("["), text, F.lit(',{"end":"'), digest, F.lit('"}]'))
    items = F.from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON)
    return text.rlike(rf"\A{_SPACE}\{{") & (F.get(items, 1)["end"] == digest)


def _is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(rf"\A{_SPACE}\z")


def _tag_entry(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), F.coalesce(value, F.lit("")).alias("value"))


def _empty_tag_entries() -> Column:
    return F.array().cast(TAG_ENTRIES_TYPE)
