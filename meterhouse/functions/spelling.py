"""Fuzzy string matching for detecting spelling variants."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this length, a single edit is more likely to be a different word than a typo.
MIN_TYPO_LENGTH = 5

# Maps accented Latin letters to their base letters.
_UNACCENTED = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter and base.islower()
}
# Numeric signs and separators between digits are significant, so they are preserved.
_SEPARATORS = r"(?<=\p{L})[\s._/-]+|[\s._/-]+(?=\p{L})|^\s+"


def plain(folded_text: Column | str) -> Column:
    """Strip accents and word separators (spaces and punctuation) from case-folded text."""
    unaccented = F.translate(
        folded_text, "".join(_UNACCENTED), "".join(_UNACCENTED.values())
    )
    return F.regexp_replace(unaccented, _SEPARATORS, "")


def typo_blocking_keys(text: Column) -> Column:
    """Return the text and its single-character deletions. Strings one typo apart share a key."""
    deletion_variants = F.transform(
        F.sequence(F.lit(1), F.length(text) + 1),
        lambda pos: F.concat(F.left(text, pos - 1), F.substr(text, pos + 1)),
    )
    meets_min_length = F.length(text) >= MIN_TYPO_LENGTH
    return F.when(meets_min_length, F.array_distinct(deletion_variants)).otherwise(
        F.array(text)
    )


def extract_digits(text: Column | str) -> Column:
    """Extract the digits of a string. Differing digits indicate distinct codes, not typos."""
    return F.regexp_replace(text, "[^0-9]", "")


def is_spelling_variant(left: Column, right: Column) -> Column:
    """Return whether one string is a typo or abbreviation of the other, e.g. 'prd' and 'prod'."""
    max_length = F.greatest(F.length(left), F.length(right))
    is_anagram = F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
    max_edit_distance = (
        F.when(is_anagram, 2).when(max_length >= MIN_TYPO_LENGTH, 1).otherwise(0)
    )
    is_typo = F.levenshtein(left, right) <= max_edit_distance
    is_abbreviated = _is_abbreviation(left, right) | _is_abbreviation(right, left)
    return (extract_digits(left) == extract_digits(right)) & (is_typo | is_abbreviated)


def _is_abbreviation(short: Column, full: Column) -> Column:
    """Return whether ``short`` is a subsequence of ``full`` (3+ characters, same first one)."""
    is_subsequence = F.levenshtein(short, full) == F.length(full) - F.length(short)
    return (
        (F.length(short) > 2)
        & full.startswith(F.left(short, F.lit(1)))
        & is_subsequence
    )
