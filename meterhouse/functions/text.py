"""Text normalization and resource ID parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full resource ID has the form /subscriptions/G/resourceGroups/R/providers/P/TYPE/NAME.
_PATH_PREFIX = "/subscriptions/"
_PROVIDER_PART = 7
_SLASHES_IN_FULL_PATH = 8


def fold(text: Column | str) -> Column:
    """Normalize text for comparison by lowercasing it and trimming trailing spaces.

    The feed uses inconsistent casing for locations, groups and resources. Accents and leading
    spaces remain significant.
    """
    return F.lower(F.rtrim(text))


def case_fold_columns(*names: str) -> list[Column]:
    """Apply ``fold`` to each named column, preserving its name."""
    return [fold(name).alias(name) for name in names]


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def resource_name(instance_id: Column | str) -> Column:
    """Return the last path segment of a resource ID, or the whole ID if it has no slash."""
    return F.substring_index(instance_id, "/", -1)


def provider(instance_id: Column | str) -> Column:
    """Return the provider in a resource ID, or '' for a bare name or a path truncated before it."""
    segment = F.split_part(instance_id, F.lit("/"), F.lit(_PROVIDER_PART))
    return F.when(_is_path(instance_id), segment).otherwise("")


def is_full_path(instance_id: Column | str) -> Column:
    """Return whether a resource ID is fully qualified, from subscription to resource name."""
    return _is_path(instance_id) & (
        count_occurrences(instance_id, "/") >= _SLASHES_IN_FULL_PATH
    )


def _is_path(instance_id: Column | str) -> Column:
    return F.startswith(F.lower(instance_id), F.lit(_PATH_PREFIX))
