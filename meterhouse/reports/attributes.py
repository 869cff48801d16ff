"""Attributes that reports can group and filter by, and their sources.

An attribute is either computed from the fact row or looked up in a dimension. The store and the
star schema expose the same attributes with the same values, so a report can run on either. Text is
case-folded, except for IDs and locations, which keep their canonical spelling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame

from meterhouse.functions.calendar import CALENDAR_ATTRIBUTES, month_of
from meterhouse.functions.keys import key_text, meter_split
from meterhouse.functions.text import fold, case_fold_columns
from meterhouse.operators.lookup import Lookup
from meterhouse.runtime.scratch import checkpoint
from meterhouse.runtime.session import run_concurrently
from meterhouse.star.organisation import (
    ORG_IDS,
    ORG_LEVELS,
    ORG_NAMES,
    SUBSCRIPTION,
    OrgLevel,
    current_names,
    last_seen,
    subscription_label,
)
from meterhouse.star.refresh import Star
from meterhouse.star.tables import METER_NAMES, location_dimension

TAG_ATTRIBUTES = ("tag_name", "tag_value")

# Drill-down paths, each ordered from the top level down.
HIERARCHIES = {
    "meter": METER_NAMES,
    "year_month_date": ("usage_year", "month_name", "usage_date"),
    "year_quarter_month_date": (
        "usage_year",
        "quarter_name",
        "month_name",
        "usage_date",
    ),
    "year_week_date": ("usage_year", "week_name", "usage_date"),
    "org_resource_group": (*ORG_NAMES, "resource_group"),
    "org_subscription": ORG_NAMES,
    "subscription_group": ("subscription_label", "resource_group"),
    "tag": TAG_ATTRIBUTES,
}


@dataclass(frozen=True)
class Dimension:
    """Attributes looked up by a join key on the fact table.

    ``members`` builds the dimension from rows with the ``mined_from`` columns and ``usage_date``.
    """

    key: str
    attributes: tuple[str, ...]
    source: DataFrame
    members: Callable[[DataFrame], DataFrame]
    mined_from: tuple[str, ...] = ()


@dataclass(frozen=True)
class Attributes:
    """The ``computed`` attributes and the ``dimensions`` of one kind of fact table."""

    computed: Mapping[str, Callable[[], Column]]
    dimensions: tuple[Dimension, ...]
    _built: dict[str, Lookup] = field(default_factory=dict)

    def dimension_of(self, attribute: str) -> Dimension | None:
        """Return the dimension containing an attribute, or None if it comes from the fact row."""
        return next((d for d in self.dimensions if attribute in d.attributes), None)

    def lookups(self, attributes: Iterable[str]) -> list[Lookup]:
        """Return the dimension lookups needed for the given attributes.

        Each lookup is built once and cached. Lookups built together share a scan where possible.
        """
        required = {
            d.key: d for d in map(self.dimension_of, attributes) if d is not None
        }
        missing = [d for key, d in required.items() if key not in self._built]
        if len(missing) > 1 and all(d.mined_from for d in missing):
            columns = (column for d in missing for column in d.mined_from)
            shared_source = checkpoint(last_seen(missing[0].source, *columns))
            missing = [replace(d, source=shared_source) for d in missing]

        def build_lookup(d: Dimension) -> None:
            self._built[d.key] = Lookup(
                d.members(d.source).select(d.key, *d.attributes), d.key
            )

        run_concurrently(self.dimensions[0].source.sparkSession, build_lookup, missing)
        return [self._built[key] for key in required]


def build_store_attributes(records: DataFrame) -> Attributes:
    """Build the store's attributes. Only current names and canonical locations need a lookup."""
    org_dims = tuple(
        Dimension(
            level.id_column,
            _get_name_attributes(level),
            records,
            partial(_get_folded_names, level=level),
            mined_from=(level.id_column, level.name_column),
        )
        for level in ORG_LEVELS
    )
    location_cols = ("usage_location",)
    location_dim = Dimension(
        "location_folded",
        location_cols,
        records,
        location_dimension,
        mined_from=location_cols,
    )
    folded_attributes = {
        name: partial(fold, name) for name in (*METER_NAMES, "resource_group")
    }
    return Attributes(
        _COMMON_COMPUTED_ATTRIBUTES | folded_attributes, (*org_dims, location_dim)
    )


def build_star_attributes(star: Star) -> Attributes:
    """Build the star schema's attributes, looked up in its persisted dimension tables."""
    org_cols = (*ORG_IDS, *ORG_NAMES, "subscription_label", "resource_group")
    locations = star.read("dim_location")
    return Attributes(
        _COMMON_COMPUTED_ATTRIBUTES
        | {"meter": partial(key_text, "meter_key", "meter_split")},
        (
            Dimension(
                "resource_group_key",
                org_cols,
                star.read("dim_org"),
                _select_star_org_attributes,
            ),
            Dimension(
                "meter",
                METER_NAMES,
                star.read("dim_meter"),
                _select_star_meter_attributes,
            ),
            Dimension(
                "location_folded",
                ("usage_location",),
                locations,
                lambda members: members,
            ),
        ),
    )


_COMMON_COMPUTED_ATTRIBUTES = {
    **{
        name: partial(label, "usage_date")
        for name, label in CALENDAR_ATTRIBUTES.items()
    },
    "usage_month": partial(month_of, "usage_date"),
    "location_folded": partial(fold, "usage_location"),
    "product_folded": partial(fold, "product"),
    "unit_folded": partial(fold, "unit_of_measure"),
    "instance_folded": partial(fold, "instance_id"),
}


def _get_name_attributes(level: OrgLevel) -> tuple[str, ...]:
    label = ("subscription_label",) if level is SUBSCRIPTION else ()
    return (level.name_column, *label)


def _get_folded_names(records: DataFrame, level: OrgLevel) -> DataFrame:
    names = current_names(records, level).select(
        level.id_column, *case_fold_columns(level.name_column)
    )
    return _with_subscription_label(names) if level is SUBSCRIPTION else names


def _select_star_org_attributes(members: DataFrame) -> DataFrame:
    return _with_subscription_label(
        members.select(
            "resource_group_key",
            *ORG_IDS,
            *case_fold_columns(*ORG_NAMES, "resource_group"),
        )
    )


def _select_star_meter_attributes(members: DataFrame) -> DataFrame:
    """Select meter attributes, adding the split to the join key to resolve meter key collisions."""
    join_key = key_text("meter_key", meter_split(*METER_NAMES[:2]))
    return members.select(join_key.alias("meter"), *case_fold_columns(*METER_NAMES))


def _with_subscription_label(members: DataFrame) -> DataFrame:
    label = subscription_label("subscription_name", "subscription_guid")
    return members.withColumn("subscription_label", label)
