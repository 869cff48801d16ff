"""Deterministic hash keys, so facts and dimensions derive the same key without a join.

Dimension key parts are concatenated with an unescaped ':' for compatibility with keys in existing
reports. As a result, ('a:b', 'c') and ('a', 'b:c') collide. Reports group by the parts themselves,
and the key checks list these collisions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.text import fold

# The first three groups of a GUID are little-endian, so their bytes are reversed.
_GUID_GROUPS = "(..)(..)(..)(..)(..)(..)(..)(..)(.{4})(.{12})"
_GUID_LAYOUT = "$4$3$2$1-$6$5-$8$7-$9-$10"


def key_text(*parts: Column | str) -> Column:
    """Concatenate the key parts with ':'."""
    return F.concat_ws(":", *parts)


def meter_key(
    category: Column | str, subcategory: Column | str, name: Column | str
) -> Column:
    """Return the meter key, hashed from its names because the vendor reuses meter IDs."""
    return digest_as_guid(
        F.md5(key_text(fold(category), fold(subcategory), fold(name)))
    )


def meter_split(category: Column | str, subcategory: Column | str) -> Column:
    """Encode the category and subcategory lengths, which disambiguate colliding meter keys."""
    return F.shiftleft(F.length(fold(category)).cast("long"), 32) + F.length(
        fold(subcategory)
    )


def resource_group_key(
    department_id: Column | str,
    account_id: Column | str,
    subscription_guid: Column | str,
    resource_group: Column | str,
) -> Column:
    """Return the resource group key, which is stable when any parent level is renamed."""
    natural_key = key_text(
        department_id, account_id, F.upper(subscription_guid), fold(resource_group)
    )
    return digest_as_guid(F.md5(natural_key))


def tag_key(name: Column | str, value: Column | str) -> Column:
    """Return the key for a tag name and value, hashed as UTF-16LE."""
    return digest_as_guid(
        F.md5(F.encode(key_text(fold(name), fold(value)), "UTF-16LE"))
    )


def digest_as_guid(digest: Column | str) -> Column:
    """Format a 32-character hex digest as an uppercase GUID."""
    return F.upper(F.regexp_replace(digest, _GUID_GROUPS, _GUID_LAYOUT))


def row_digest(columns: Iterable[str]) -> Column:
    """Return a null-safe, 32-byte hash of the exact values in ``columns``.

    Comparing wide rows by their SHA-256 hash shuffles only a few percent of the data.
    """
    return F.expr(f"unhex(sha2(to_json(struct({', '.join(columns)})), 256))")
