"""Reporting model that aggregates four measures by arbitrary attributes and filters.

    model = UsageModel.of_store(records, tags)
    production = model.tagged(Tag("env", "prod")).keep(meter_category=["compute", "storage"])
    production.summarize("department_name", "year_month")
    production.rollup(depth=HIERARCHIES["meter"])

Each record is counted once per report cell it belongs to. Only the dimensions that a report
references are built, and they are joined after the fact table has been pre-aggregated.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.dates import ALL_TIME, DateRange
from meterhouse.functions.money import coalesce_zero
from meterhouse.functions.text import fold
from meterhouse.operators.frames import (
    join_on_record_id,
    repartition_by_record_id,
    union_all,
)
from meterhouse.operators.lookup import Lookup
from meterhouse.operators.tagging import Tag, matches_any_tag, visible_tags
from meterhouse.reports.attributes import (
    TAG_ATTRIBUTES,
    Attributes,
    build_star_attributes,
    build_store_attributes,
)
from meterhouse.runtime.scratch import scratch_table
from meterhouse.star.refresh import BRIDGE, FACT, Star

# Reads a table. The date range is a pruning hint, so rows outside it may still be returned.
Reader = Callable[[DateRange], DataFrame]

# Aggregate expression for each measure, over rows pre-aggregated by cell and resource.
# Quantity is summed across units, and distinct resource counts are not additive across cells.
_MEASURES = {
    "cost": "sum(cost)",
    "quantity": "sum(quantity)",
    "records": "sum(records)",
    "instances": "count(DISTINCT instance_folded)",
}
MEASURES = tuple(_MEASURES)

# Columns returned for each charge in a drill-through.
_CHARGE_DETAILS = (
    "record_id",
    "usage_date",
    "product",
    "cost",
    "consumed_quantity",
    "unit_of_measure",
    "instance_id",
)


@dataclass(frozen=True)
class UsageModel:
    """Immutable, filtered view of facts and their visible tags. Filter methods return a copy."""

    read_facts: Reader
    read_tags: Reader
    attributes: Attributes
    days: DateRange = ALL_TIME
    fact_filters: tuple[Callable[[DataFrame], DataFrame], ...] = ()
    tag_filters: tuple[Column, ...] = ()

    @classmethod
    def of_store(cls, records: DataFrame, tags: DataFrame) -> UsageModel:
        """Build a model directly from stored records and tags."""
        return cls(lambda _: records, lambda _: tags, build_store_attributes(records))

    @classmethod
    def of_star(cls, star: Star) -> UsageModel:
        """Build a model from a persisted star schema, reading only the requested months."""
        readers = (partial(star.read_days, table) for table in (FACT, BRIDGE))
        return cls(*readers, build_star_attributes(star))

    @cached_property
    def facts(self) -> DataFrame:
        """Fact rows with all filters applied except tag filters."""
        return reduce(
            lambda df, fn: fn(df), self.fact_filters, self.read_facts(self.days)
        )

    @cached_property
    def tags(self) -> DataFrame:
        """Visible tags with the tag filters applied."""
        visible_df = visible_tags(self.read_tags(self.days))
        return reduce(
            lambda df, predicate: df.where(predicate), self.tag_filters, visible_df
        )

    def during(self, days: DateRange) -> UsageModel:
        """Filter records to a date range."""
        return replace(
            self._with_filter(lambda facts: facts.where(days.holds())), days=days
        )

    def confined_to(self, subscriptions: DataFrame) -> UsageModel:
        """Restrict the model's source data to the given ``subscription_guid`` values.

        Unlike a filter, this also hides tags that appear only on out-of-scope records.
        """
        allowed = subscriptions.select("subscription_guid").distinct()
        if self.attributes.dimension_of("subscription_guid") is not None:
            (lookup,) = self.attributes.lookups(allowed.columns)
            allowed = lookup.table.join(allowed, allowed.columns, "left_semi").select(
                lookup.key
            )
        allowed_keys = Lookup(allowed, *allowed.columns)

        def read_scoped_facts(days: DateRange) -> DataFrame:
            return allowed_keys.join(
                self.read_facts(days), spread_by="record_id", how="left_semi"
            )

        def read_scoped_tags(days: DateRange) -> DataFrame:
            return join_on_record_id(
                self.read_tags(days), read_scoped_facts(days), "left_semi"
            )

        return replace(self, read_facts=read_scoped_facts, read_tags=read_scoped_tags)

    def keep(self, **allowed: Iterable) -> UsageModel:
        """Keep records that match an allowed value for every attribute. Text is case-folded.

        Current names and canonical spellings are derived from all records, regardless of filters.
        """
        return self._with_filter(
            partial(
                self._filtered, values_of=_normalise_filter_values(allowed), wanted=True
            )
        )

    def drop(self, **excluded: Iterable) -> UsageModel:
        """Drop records that match an excluded value for any attribute."""
        return self._with_filter(
            partial(
                self._filtered,
                values_of=_normalise_filter_values(excluded),
                wanted=False,
            )
        )

    def tagged(self, *tags: Tag) -> UsageModel:
        """Keep records with any of the given tags. Grouping by tag then shows only these tags."""
        return replace(self, tag_filters=(*self.tag_filters, matches_any_tag(tags)))

    def details(self, *columns: str) -> DataFrame:
        """Return one row per filtered record, with the given attributes and fact columns."""
        df = self._select(self._selected_facts(), ["record_id", *columns])
        return self._with_members(df, columns, spread_by="record_id").select(*columns)

    def drill_through(self, measure: str, *attributes: str) -> DataFrame:
        """Return the detail rows for a measure: charges, or their instance IDs for 'instances'.

        Any ``attributes`` are inserted after the first column.
        """
        _validate_measures([measure])
        first, *rest = ("instance_id",) if measure == "instances" else _CHARGE_DETAILS
        details_df = self.details(*_deduplicate([first, *attributes, *rest]))
        return details_df.withColumnRenamed("cost", "extended_cost")

    def summarize(self, *by: str, measures: Sequence[str] = MEASURES) -> DataFrame:
        """Aggregate the measures for each attribute combination that has records.

        When grouping by a tag attribute, a record counts in full under each of its tags.
        """
        cells = self._cells([by], measures)
        return cells.groupBy(*by).agg(*_measure_aggregates(measures))

    def rollup(
        self, *by: str, measures: Sequence[str] = MEASURES, **axes: Sequence[str]
    ) -> DataFrame:
        """Aggregate the measures at every combination of levels of one or more hierarchies.

        Each keyword maps a depth column name to the levels of one hierarchy. Depth 0 is the
        total, and levels below a row's depth are null. Every row is also grouped ``by`` the given
        attributes. Empty cells are omitted, but without ``by`` the grand total always appears.
        """
        if any(
            0 < len(_exclude_tag_attributes(levels)) < len(levels)
            for levels in axes.values()
        ):
            raise ValueError("tag attributes need a hierarchy of their own")
        columns = [*by, *itertools.chain(*axes.values())]
        paths = (
            [levels[:depth] for depth in range(len(levels) + 1)]
            for levels in axes.values()
        )
        groupings = [
            tuple(itertools.chain(by, *parts)) for parts in itertools.product(*paths)
        ]

        # _cells has already rolled up the tag levels, so include them in every grouping set.
        tag_levels = [level for level in columns if level in TAG_ATTRIBUTES]
        sets = _deduplicate(
            (*_exclude_tag_attributes(grouping), *tag_levels) for grouping in groupings
        )
        depth_columns = [
            F.expr(" + ".join(f"int({level} IS NOT NULL)" for level in levels)).alias(
                name
            )
            for name, levels in axes.items()
        ]
        cells = self._cells(groupings, measures)
        # A plain groupBy preserves the input partitioning, whereas groupingSets does not.
        grouped = (
            cells.groupingSets(sets, *columns)
            if len(sets) > 1
            else cells.groupBy(*columns)
        )
        report = grouped.agg(*_measure_aggregates(measures)).select(
            *depth_columns, *columns, *measures
        )
        if by:
            return report
        zero_total = report.sparkSession.sql(
            f"SELECT 0 AS {', 0 AS '.join([*axes, *measures])}"
        )
        sums = (F.sum(name).alias(name) for name in measures)
        return union_all([report, zero_total]).groupBy(*axes, *columns).agg(*sums)

    def tag_slicer(self) -> DataFrame:
        """Return every visible tag with the count and cost of its filtered records."""
        selected_df = self.facts.select("record_id", "cost")
        all_tags_df = replace(self, days=ALL_TIME)._tag_cells([TAG_ATTRIBUTES])
        return (
            join_on_record_id(all_tags_df, selected_df, "left")
            .groupBy(*TAG_ATTRIBUTES)
            .agg(
                F.count("cost").alias("selected_records"),
                coalesce_zero(F.sum("cost")).alias("selected_cost"),
            )
        )

    def _with_filter(self, filter_fn: Callable[[DataFrame], DataFrame]) -> UsageModel:
        return replace(self, fact_filters=(*self.fact_filters, filter_fn))

    def _filtered(
        self, facts: DataFrame, values_of: Mapping[str, list], wanted: bool
    ) -> DataFrame:
        for attribute, values in values_of.items():
            if self.attributes.dimension_of(attribute) is None:
                facts = facts.where(_is_in(self._column(attribute), values) == wanted)
            else:
                (lookup,) = self.attributes.lookups([attribute])
                filtered_lookup = lookup.where(
                    _is_in(F.col(attribute), values) == wanted
                )
                keyed_df = facts.withColumns(
                    {key: self._column(key) for key in lookup.key}
                )
                facts = filtered_lookup.join(
                    keyed_df, spread_by="record_id", how="left_semi"
                )
        return facts

    def _selected_facts(self) -> DataFrame:
        if self.tag_filters:
            return join_on_record_id(self.facts, self.tags, "left_semi")
        return self.facts

    def _cells(
        self, groupings: Sequence[Sequence[str]], measures: Sequence[str]
    ) -> DataFrame:
        """Pre-aggregate facts to the report's finest grain, and by resource if counting instances.

        A record can have multiple tags, so tag subtotals cannot be summed from their children. The
        record is duplicated for each combination of tag attributes, with the others set to null.
        """
        attributes = _deduplicate(itertools.chain(*groupings))
        resource_cols = ["instance_folded"] if "instances" in measures else []
        group_cols = [*_exclude_tag_attributes(attributes), *resource_cols]
        fact_cols = ["record_id", "cost", "consumed_quantity"]

        tag_sets = _deduplicate(
            tuple(a for a in g if a in TAG_ATTRIBUTES) for g in groupings
        )
        dfs = []
        if () in tag_sets:
            dfs.append(self._select(self._selected_facts(), group_cols + fact_cols))
        if any(tag_sets):
            tag_cells = self._tag_cells([tag_set for tag_set in tag_sets if tag_set])
            dfs.append(
                join_on_record_id(
                    self._select(self.facts, group_cols + fact_cols), tag_cells
                )
            )

        df = union_all(dfs)
        aggregated_df = df.groupBy(
            *(name for name in df.columns if name not in fact_cols)
        ).agg(
            F.sum("cost").alias("cost"),
            F.sum("consumed_quantity").alias("quantity"),
            F.count("*").alias("records"),
        )
        if not all(lookup.is_small for lookup in self.attributes.lookups(attributes)):
            # Materialise because a large lookup scans its input twice, first to detect hot keys.
            aggregated_df = scratch_table(aggregated_df)
        return self._with_members(
            aggregated_df, attributes, spread_by=(*resource_cols, "cost")[0]
        )

    def _tag_cells(self, tag_sets: Sequence[Sequence[str]]) -> DataFrame:
        """Return one row per record and tag group, across the given tag grouping sets."""
        stack_args = ", ".join(
            name if name in tag_set else "string(NULL)"
            for tag_set in tag_sets
            for name in TAG_ATTRIBUTES
        )
        # A single shuffle on record_id serves both the deduplication and the join to the facts.
        return (
            repartition_by_record_id(self.tags, self.read_tags(self.days).count())
            .selectExpr(
                "record_id",
                f"stack({len(tag_sets)}, {stack_args}) AS (tag_name, tag_value)",
            )
            .distinct()
        )

    def _select(self, facts: DataFrame, attributes: Iterable[str]) -> DataFrame:
        """Select fact-level attributes, and the join keys for dimension attributes."""
        dimension_of = self.attributes.dimension_of
        names = _deduplicate(
            d.key if (d := dimension_of(name)) else name for name in attributes
        )
        return facts.select(*(self._column(name).alias(name) for name in names))

    def _with_members(
        self, df: DataFrame, attributes: Iterable[str], spread_by: str
    ) -> DataFrame:
        for lookup in self.attributes.lookups(attributes):
            df = lookup.join(df, spread_by=spread_by)
        return df

    def _column(self, name: str) -> Column:
        if name in self.attributes.computed:
            return self.attributes.computed[name]()
        if name not in self.facts.columns:
            raise ValueError(
                f"{name!r} is neither an attribute nor a column of the facts"
            )
        return F.col(name)


def _normalise_filter_values(values_of: Mapping[str, Iterable]) -> dict[str, list]:
    return {
        name: [val] if isinstance(val, str) else list(val)
        for name, val in values_of.items()
    }


def _is_in(column: Column, values: list) -> Column:
    if any(isinstance(value, str) for value in values):
        return fold(column).isin(*(fold(F.lit(value)) for value in values))
    return column.isin(values)


def _validate_measures(measures: Sequence[str]) -> None:
    if not measures or not set(measures) <= set(MEASURES):
        raise ValueError(f"choose measures from {MEASURES}, not {tuple(measures)}")


def _measure_aggregates(measures: Sequence[str]) -> list[Column]:
    _validate_measures(measures)
    return [F.expr(f"{_MEASURES[name]} AS {name}") for name in measures]


def _exclude_tag_attributes(attributes: Iterable[str]) -> list[str]:
    return [name for name in attributes if name not in TAG_ATTRIBUTES]


def _deduplicate(items: Iterable) -> list:
    return list(dict.fromkeys(items))
